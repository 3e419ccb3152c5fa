"""Late posts, incidents, reposts and thresholds against SQL and plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from textsignal.operators.ordering import in_order, row_numbers
from textsignal.plans import documents, timelines
from textsignal.plans.documents_sql import THRESHOLD_REPORT_SQL
from textsignal.plans.timelines_sql import INCIDENT_REPORT_SQL, LATE_POST_REPORT_SQL, REPOST_REPORT_SQL
from tests.oracle import assert_same, duck

START = dt.datetime(2024, 5, 1)


def test_jobs_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(timelines.late_post_report(spark, sf001), con, LATE_POST_REPORT_SQL)
    assert_same(timelines.incident_report(spark, sf001), con, INCIDENT_REPORT_SQL)
    assert_same(timelines.repost_report(spark, sf001), con, REPOST_REPORT_SQL)
    assert_same(documents.threshold_report(spark, sf001), con, THRESHOLD_REPORT_SQL)


def test_rows_are_numbered_over_all_ranges(spark):
    rows = [(random.Random(i).randint(0, 40), i) for i in range(500)]
    placed = in_order(spark.createDataFrame(rows, "a long, b long"), ["a", "b"], ranges=7)
    assert [(r.a, r.b) for r in row_numbers(placed).orderBy("row_no").collect()] == sorted(rows)
    assert placed.select("_range").distinct().count() == 7


@pytest.mark.parametrize("ranges", [1, 9])
def test_late_posts_equal_a_plain_loop(spark, ranges):
    rng = random.Random(ranges)
    at = lambda: START + dt.timedelta(minutes=rng.randint(0, 3000))
    rows = [(rng.choice("abc"), created := at(), created + dt.timedelta(minutes=rng.choice([0, 0, 1, 2000]))) for _ in range(400)]
    want: dict[tuple, list[int]] = {}
    for handle, created, arrived in rows:
        newest = max((c for _, c, a in rows if a < arrived), default=created)
        late = (newest - created) // dt.timedelta(microseconds=1)
        total = want.setdefault((handle, created.date()), [0, 0, 0])
        total[:] = [total[0] + 1, total[1] + (late > 0), max(total[2], late)]
    found = timelines.late_posts(spark.createDataFrame(rows, "handle string, created_at timestamp, arrived_at timestamp"), ranges).collect()
    assert {(r.handle, r.day): [r.n_posts, r.n_late, r.max_late_us] for r in found} == {k: v for k, v in want.items() if v[1]}


@pytest.mark.parametrize("gap", [0, 90, 3600])
def test_incidents_equal_a_plain_loop(spark, gap):
    rng = random.Random(gap)
    rows = [(i, rng.choice([None, None, "flood", ""]), rng.choice("abcd"), START + dt.timedelta(seconds=rng.randint(0, 400) * 30), rng.randint(80, 99) / 100) for i in range(300)]
    want, last = {}, {}
    for i, keyword, handle, created, confidence in sorted(rows, key=lambda r: r[3]):
        before = last.get(keyword)
        if before is None or (created - before["end"]).total_seconds() > gap:
            before = last[keyword] = {"end": created, "n": 0, "handles": set(), "top": (0, 0)}
            want[keyword, created] = before
        before |= {"end": created, "n": before["n"] + 1, "top": max(before["top"], (confidence, -i))}
        before["handles"].add(handle)
    frame = spark.createDataFrame(rows, "post_id long, keyword string, handle string, created_at timestamp, confidence double")
    found = timelines.incidents(frame, gap, ranges=11).collect()
    assert {(r.keyword, r.started_at): (r.ended_at, r.n_posts, r.n_handles, r.top_post_id) for r in found} == {
        k: (v["end"], v["n"], len(v["handles"]), -v["top"][1]) for k, v in want.items()
    }
    assert len(found) == len(want)


def test_repost_marks(spark):
    texts = {"RT RT a": "a", "RT  a": " a", "rt a": "rt a", "RT ": "", "a RT b": "a RT b", "RT " * 20_000 + "x": "x"}
    frame = spark.createDataFrame([*texts.items()], "text string, want string")
    assert frame.where(timelines.without_repost_marks(F.col("text")) != F.col("want")).count() == 0


def test_thresholds_without_flagged_rows(spark):
    rows = spark.createDataFrame([(1, 0.5, 1), (0, 0.99, 1), (1, 0.8, 0), (1, 1.0, 1)], "prediction int, confidence double, toxic int")
    found = {str(r.threshold): (r.n_flagged, r.n_correct, r.recall) for r in documents.threshold_counts(rows, "toxic").collect()}
    assert len(found) == 50
    assert (found["0.50"], found["0.79"], found["0.80"], found["0.99"]) == ((2, 1, 1 / 3), (2, 1, 1 / 3), (1, 1, 1 / 3), (1, 1, 1 / 3))
    none = documents.threshold_counts(rows.limit(0), "toxic").collect()
    assert len(none) == 50 and {(r.n_flagged, r.precision, r.recall) for r in none} == {(0, None, None)}
