"""Jobs that check a lexicon model on the posts it scores.

``drift_report`` shows when the posts have moved away from what the model was
made for; ``term_influence`` shows which of its words decide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsignal.functions.text import is_blank, letter_tokens
from textsignal.operators.lexicon import LexiconModel, lexicon_score, score_tokens, term_hits
from textsignal.plans.posts import DEFAULT_MODEL, lexicon, posts, utc_day
from textsignal.sources.tables import read_table
from textsignal.sources.workspace import stored


def score_drift(scored: DataFrame, base: dt.date | None = None) -> DataFrame:
    """``month, n_posts, positive_share, shift`` of rows with ``month`` and score ``z``.

    ``shift`` is the greatest distance between the cumulative distributions of
    scores in a month and in the ``base`` month, by default the earliest; it is null
    if that month has no rows.  Rows are folded to one per month and score, and
    only these counts are put in order.
    """
    counted = stored(scored.groupBy("month", "z").agg(F.count("*").alias("n")), "score-counts")
    months = [r.month for r in counted.select("month").distinct().collect()]
    base = base or min(months, default=None)
    own = counted.select("month", "z", "n", F.lit(0).alias("n_base"))
    every_month = F.explode(F.array(*map(F.lit, months)).cast("array<date>")).alias("month")
    compared = counted.where(F.col("month") == F.lit(base)).select(every_month, "z", F.lit(0).alias("n"), F.col("n").alias("n_base"))
    steps = own.unionByName(compared).groupBy("month", "z").agg(F.sum("n").alias("n"), F.sum("n_base").alias("n_base"))
    whole = Window.partitionBy("month")
    share = lambda n: F.try_divide(F.sum(n).over(whole.orderBy("z")), F.sum(n).over(whole))
    return (
        steps.withColumn("apart", F.abs(share("n") - share("n_base")))
        .groupBy("month")
        .agg(
            F.sum("n").alias("n_posts"),
            (F.sum(F.when(F.col("z") > 0, F.col("n")).otherwise(0)) / F.sum("n")).alias("positive_share"),
            F.max("apart").alias("shift"),
        )
    )


def drift_report(spark: SparkSession, data_dir: str, base: dt.date | None = None, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Each month's scores compared with those of a base month; blank texts are left out."""
    rows = posts(spark, data_dir).where(~is_blank("text"))
    month = F.trunc(utc_day("created_at"), "month").alias("month")
    return score_drift(rows.select(month, lexicon_score("text", lexicon(spark, data_dir, model_name)).alias("z")), base)


def term_uses(texts: DataFrame, models: list[LexiconModel], text: str = "text") -> DataFrame:
    """``model_name, term, n_posts, n_positive, n_decisive`` for the terms that occur.

    A term is decisive in a text if its class would be another with the term's
    weight at 0.  Each text is split into tokens once for all models.
    """
    tokens = texts.select(letter_tokens(text).alias("tokens"))
    by_model = [F.struct(F.lit(m.name).alias("model_name"), score_tokens("tokens", m).alias("z"), term_hits("tokens", m).alias("hits")) for m in models]
    hits = tokens.select(F.explode(F.array(*by_model)).alias("scored")).select("scored.model_name", "scored.z", F.explode("scored.hits").alias("hit"))
    positive = F.col("z") > 0
    without = F.col("z") - F.col("hit.weight") * F.col("hit.n") > 0
    return hits.groupBy("model_name", F.col("hit.term").alias("term")).agg(
        F.count("*").alias("n_posts"), F.count_if(positive).alias("n_positive"), F.count_if(positive != without).alias("n_decisive")
    )


def term_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts have each term of each model, and how many of them it decides.

    Terms that no post has are there with zeros.
    """
    names = read_table(spark, data_dir, "models").select("model_name").distinct()
    terms = read_table(spark, data_dir, "model_terms").select("model_name", "term", "weight").distinct().join(names, "model_name", "left_semi")
    models = [lexicon(spark, data_dir, r.model_name) for r in names.collect()]
    counts = ["n_posts", "n_positive", "n_decisive"]
    if not models:
        return terms.select("*", *[F.lit(0).cast("long").alias(c) for c in counts])
    return terms.join(term_uses(posts(spark, data_dir).where("text is not null"), models), ["model_name", "term"], "left").fillna(0, counts)
