"""The learned classifier by held-out agreement; CSV files without a schema."""

from __future__ import annotations

import os

import pytest

from textsignal.operators import learned
from textsignal.operators.lexicon import lexicon_from_weights
from textsignal.plans import models
from textsignal.plans.csv_scoring import score_unknown_csv

LEXICON = lexicon_from_weights({"flood": 1.0}, bias=-0.5, max_tokens=100)


def test_held_out_posts_agree_with_their_labels(spark, sf001, scratch_dir):
    rows = models.train_text_classifier(spark, sf001, f"{scratch_dir}/models").collect()
    table = spark.read.parquet(f"{sf001}/posts.parquet").where("text is not null and post_id % 5 = 0")
    assert len(rows) == table.count()
    assert sum(r.label == r.prediction for r in rows) / len(rows) > 0.97
    blank = [r for r in rows if r.confidence == 0.0]
    assert blank and all(r.prediction == 0 for r in blank) and all(0.5 <= r.confidence <= 1 for r in rows if r not in blank)


def test_versions_of_a_model_folder(spark, scratch_dir):
    frame = lambda rows: spark.createDataFrame(rows, "text string, label int")
    calm, alarm = "all is calm today", "flood and fire"
    for rows in ([(calm, 0), (alarm, 1)] * 20, [(calm, 1), (alarm, 0)] * 20):
        learned.save(spark, learned.train(frame(rows)), scratch_dir)
    classes = lambda version: [r.prediction for r in learned.predict(frame([(calm, 0), (alarm, 0), (None, 0)]), learned.load(spark, scratch_dir, version)).collect()]
    assert (classes(1), classes(2), classes(None)) == ([0, 1, 0], [1, 0, 0], [1, 0, 0])
    with pytest.raises(ValueError):
        learned.load(spark, scratch_dir, 3)


FILES = {
    "lf": ('n,text,padded,,when,mixed\n1,"flood, ""big""\r\nnow", 2 ,k,2024-01-01T00:00:00.123456Z,1\n-7,"",3,k,2024-01-01 10:00+02:00,x\n,calm,,,,\n', "bigint string string string timestamp string"),
    "crlf": ('﻿prediction,text,n,day\r\n1.5,"a\r\nflood",1,2024-01-01\r\n2, calm ,99999999999999999999,2024-01-02\r\n', "double string double string"),
}


@pytest.mark.parametrize("name", FILES)
def test_csv_of_any_columns(spark, scratch_dir, name):
    content, types = FILES[name]
    path = os.path.join(scratch_dir, "data.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(content)
    scored = score_unknown_csv(spark, path, LEXICON)
    assert [t for _, t in scored.dtypes[:-3]] == types.split()
    rows = scored.collect()
    assert [r["prediction"] for r in rows] == [1, 0]
    if name == "lf":
        assert (rows[0].text, rows[0].padded, rows[0].when.microsecond, rows[1].n) == ('flood, "big"\r\nnow', " 2 ", 123456, None)
    else:
        assert (rows[0].text, rows[0].csv_prediction, rows[1].text) == ("a\r\nflood", 1.5, " calm ")
    with pytest.raises(ValueError):
        score_unknown_csv(spark, path, LEXICON, "body")
