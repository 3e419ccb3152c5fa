"""Alerts of several authors, and the steps of a stream, against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from textsignal.plans import posts as P
from textsignal.streaming import runner
from textsignal.streaming.corroborated import corroborated, corroborated_alerts

HOUR = dt.timedelta(hours=1)


def _plain(rows: list[tuple], window: dt.timedelta, authors: int) -> set[tuple]:
    found, raised = set(), {}
    ordered = sorted(rows, key=lambda r: (r[4], r[0]))
    for i, (post, keyword, _, _, at) in enumerate(ordered):
        handles = {h for _, k, h, created, _ in ordered[: i + 1] if k == keyword and created > at - window}
        if len(handles) >= authors and not (keyword in raised and raised[keyword] > at - window):
            raised[keyword] = at
            found.add((post, keyword, at, len(handles)))
    return found


@pytest.mark.parametrize("posts_per_batch", [1000, 70])
def test_alerts_equal_a_plain_loop(spark, scratch_dir, posts_per_batch):
    rng = random.Random(8)
    start = dt.datetime(2024, 5, 1)
    rows = []
    for i in range(400):
        created = start + dt.timedelta(minutes=rng.randint(0, 1500))
        rows.append((i, rng.choice([None, None, "flood", ""]), rng.choice("abcdefgh"), created, created + dt.timedelta(minutes=rng.choice([0, 0, 1, 60, 300]))))
    frame = spark.createDataFrame(rows, "post_id long, keyword string, handle string, created_at timestamp, arrived_at timestamp")
    want = _plain(rows, HOUR, 3)
    for _ in range(2):
        # The second run finds all steps done.
        found = corroborated(frame, scratch_dir, posts_per_batch=posts_per_batch, ranges=5)
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert len(want) > 20
    assert corroborated(frame.limit(0), f"{scratch_dir}/none").collect() == []


def test_posts_of_a_data_folder(spark, sf001):
    found = {tuple(r) for r in corroborated_alerts(spark, sf001).collect()}
    confident = P.confident_posts(spark, sf001, columns=("post_id", "text", "keyword", "handle", "created_at"))
    arrivals = spark.read.parquet(f"{sf001}/post_arrivals.parquet")
    rows = [(r.post_id, r.keyword and r.keyword.replace("%20", " "), r.handle, r.created_at, r.arrived_at) for r in confident.join(arrivals, "post_id").collect()]
    assert found == _plain(rows, HOUR, 3) and found


def test_steps_go_on_after_a_failure(spark, scratch_dir):
    ran = []

    def run(step: int) -> None:
        ran.append(step)
        if ran == [0, 1, 2]:
            raise ValueError("stopped for the test")

    with pytest.raises(RuntimeError, match="stopped for the test"):
        runner.run_steps(spark, 4, run, checkpoint=scratch_dir)
    runner.run_steps(spark, 4, run, checkpoint=scratch_dir)
    assert ran == [0, 1, 2, 2, 3]
