"""Calibration, drift, deciding terms and places against SQL and plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from textsignal.operators.calibration import calibrated, fit_steps
from textsignal.operators.lexicon import lexicon_from_weights
from textsignal.plans import documents, model_checks, places
from textsignal.plans.documents_sql import CALIBRATE_CONFIDENCE_SQL
from textsignal.plans.model_checks_sql import DRIFT_REPORT_SQL, TERM_INFLUENCE_SQL
from textsignal.plans.places_sql import PLACE_REPORT_SQL
from tests.oracle import assert_same, duck


def test_jobs_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(documents.calibrate_confidence(spark, sf001), con, CALIBRATE_CONFIDENCE_SQL)
    assert_same(model_checks.drift_report(spark, sf001), con, DRIFT_REPORT_SQL)
    assert_same(model_checks.term_influence(spark, sf001), con, TERM_INFLUENCE_SQL)
    assert_same(places.place_report(spark, sf001), con, PLACE_REPORT_SQL)


def _pooled(rows: list[tuple[float, int]]) -> dict[float, float]:
    """Neighbouring scores are pooled as long as a share falls."""
    pools: list[list] = []
    for score in sorted({s for s, _ in rows}):
        own = [t for s, t in rows if s == score]
        pools.append([[score], sum(own), len(own)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            scores, true, n = pools.pop()
            pools[-1] = [pools[-1][0] + scores, pools[-1][1] + true, pools[-1][2] + n]
    return {s: true / n for scores, true, n in pools for s in scores}


def test_calibration_is_the_closest_rising_fit(spark):
    rng = random.Random(2)
    rows = [(float(s := rng.randint(0, 30)), int(rng.random() < s / 40)) for _ in range(300)]
    steps = fit_steps(spark.createDataFrame([*rows, (3.0, None), (None, 1)], "z double, truth int"), "z", "truth")
    want = _pooled(rows)
    asked = [*want, -5.0, 99.0, 7.5]
    found = {r.z: r.p for r in spark.createDataFrame([(z,) for z in asked], "z double").select("z", calibrated(F.col("z"), steps).alias("p")).collect()}
    below = lambda z: max((s for s in want if s <= z), default=min(want))
    assert all(abs(found[z] - want[below(z)]) < 1e-12 for z in asked)
    assert fit_steps(spark.createDataFrame([], "z double, truth int"), "z", "truth") == []
    assert spark.range(1).select(calibrated(F.lit(1.0), []).alias("p")).first().p is None


def test_shift_from_a_named_month(spark):
    may, june, july = (dt.date(2024, m, 1) for m in (5, 6, 7))
    rows = spark.createDataFrame([(may, -1.0), (may, 2.0), (may, 2.0), (june, 2.0), *[(july, z) for z in (-1.0, 2.0, 2.0) * 3]], "month date, z double")
    shifts = lambda base=None: {r.month: round(r.shift, 9) for r in model_checks.score_drift(rows, base).collect()}
    assert shifts() == {may: 0, june: round(1 / 3, 9), july: 0}
    assert shifts(june) == {may: round(1 / 3, 9), june: 0, july: round(1 / 3, 9)}
    assert {r.shift for r in model_checks.score_drift(rows, dt.date(2020, 1, 1)).collect()} == {None}
    assert model_checks.score_drift(rows.limit(0)).count() == 0


def test_repeated_terms_lose_their_weight_together(spark):
    model = lexicon_from_weights({"fire": 0.5, "calm": -1.0, "rain": 0.0}, bias=-0.75, max_tokens=4, name="made-up")
    texts = ["Fire fire", "fire", "fire FIRE calm fire", "rain fire fire fire calm", "", None, "a b c d fire"]
    found = model_checks.term_uses(spark.createDataFrame([(t,) for t in texts], "text string"), [model]).collect()
    assert {r.term: (r.n_posts, r.n_positive, r.n_decisive) for r in found} == {"fire": (4, 2, 2), "calm": (1, 0, 1), "rain": (1, 1, 0)}


def test_places_are_found_between_other_signs(spark):
    names = ["Ost", "Ost!", "New Ost", "Ost, Bay", "Ås (N.)", "ost", "  Ost　", "", None, "É1", " ", "D.C."]
    known = {"Ost", "Ost!", "New Ost", "Ost, Bay", "Ås (N.)", "É1", "D.C."}
    signs = ["Ost", "New", " ", " ", "!", "!", ",", " Bay", "x", "Ås (N.)", "\n", "É1", "D.C.", "2", "\U0001d400"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 9))) for _ in range(400)] + [None, "Ost " * 20_000]
    listed = places.place_names(spark.createDataFrame([(n,) for n in names], "location string"))
    assert {r.place for r in listed.collect()} == known
    frame = spark.createDataFrame([*enumerate(texts)], "post_id long, text string")
    found = [(r.post_id, r.place) for r in places.mentions(frame, listed, ["post_id"]).collect()]
    # Python's isalnum() is true for the letters and digits used here.
    alone = lambda text, m: not text[: m.start()][-1:].isalnum() and not text[m.start() + len(m[1]) :][:1].isalnum()
    want = {(i, n) for i, t in enumerate(texts) if t for n in known if any(alone(t, m) for m in re.finditer(f"(?=({re.escape(n)}))", t))}
    assert sorted(found) == sorted(want)
