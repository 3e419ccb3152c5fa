"""Where disasters are reported: posts counted per place.

The names of places come from the authors' own locations, so there may be very
many.  A text is therefore not searched for each name: the passages of it that
could be a name are joined with the names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.functions.text import NON_BLANK_PATTERN
from textsignal.plans.posts import DEFAULT_MODEL, confident_posts, posts
from textsignal.sources.workspace import stored

# Words of letters and digits, and what stands between them.
_PIECES = r"[\p{L}\p{N}]++|[^\p{L}\p{N}]++"
_CAPITAL = r"^\p{Lu}"


def _trimmed(text: Column) -> Column:
    """The text without outer white space, of any of Python's ``strip()`` characters."""
    return F.regexp_extract(text, f"(?s){NON_BLANK_PATTERN}(?:.*{NON_BLANK_PATTERN})?", 0)


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_PIECES), 0)


def place_names(locations: DataFrame) -> DataFrame:
    """The distinct ``place`` names in ``location`` that start with a capital letter.

    ``core`` is the name up to its last word, ``words`` their number and ``tail`` the
    signs behind it.
    """
    names = locations.select(_trimmed(F.col("location")).alias("place")).where(F.col("place").rlike(_CAPITAL)).distinct()
    pieces = names.withColumn("pieces", _pieces(F.col("place")))
    words = F.ceil(F.size("pieces") / 2).cast("int")
    core = F.array_join(F.slice("pieces", 1, 2 * words - 1), "")
    return pieces.select("place", core.alias("core"), words.alias("words"), F.coalesce(F.get("pieces", 2 * words - 1), F.lit("")).alias("tail"))


def mentions(texts: DataFrame, names: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``place`` for each place named in ``text``, once or more.

    A name counts where no letter or digit stands directly before or after it.
    """
    lengths = F.array(*[F.lit(r.words) for r in names.select("words").distinct().collect()]).cast("array<int>")
    pieces = F.col("pieces")
    starts = F.filter(F.transform(pieces, lambda piece, i: F.when(piece.rlike(_CAPITAL), i)), lambda i: i.isNotNull())

    def passage(i: Column, words: Column) -> Column:
        after = i + 2 * words - 1
        core = F.array_join(F.slice(pieces, i + 1, 2 * words - 1), "")
        return F.struct(core.alias("core"), F.coalesce(F.get(pieces, after), F.lit("")).alias("gap"), (after + 1 >= F.size(pieces)).alias("ends"))

    def from_start(i: Column) -> Column:
        return F.transform(F.filter(lengths, lambda words: i + 2 * words - 1 <= F.size(pieces)), lambda words: passage(i, words))

    passages = texts.select(*keep, _pieces(F.col("text")).alias("pieces")).select(*keep, F.explode(F.array_distinct(F.flatten(F.transform(starts, from_start)))).alias("of"))
    found = passages.select(*keep, "of.*").join(names.select("place", "core", "tail"), "core")
    # The last signs of a name must not be all that parts it from a next word.
    fits = (F.col("tail") == "") | F.col("gap").startswith(F.col("tail")) & (F.col("ends") | (F.col("gap") != F.col("tail")))
    return found.where(fits).select(*keep, "place").distinct()


def place_counts(found: DataFrame, names: DataFrame) -> DataFrame:
    """``found`` posts counted per place, by the author's location and by the text.

    ``found`` has ``post_id``, ``text``, ``location`` and ``created_at``.  A post counts once
    for each of its places.
    """
    keep = ["post_id", "created_at"]
    located = found.select(*keep, _trimmed(F.col("location")).alias("place")).join(names.select("place"), "place", "left_semi")
    both = located.withColumn("located", F.lit(True)).unionByName(mentions(found, names, keep).withColumn("located", F.lit(False)))
    by_post = both.groupBy("place", *keep).agg(F.bool_or("located").alias("located"), F.bool_or(~F.col("located")).alias("mentioned"))
    return by_post.groupBy("place").agg(
        F.count("*").alias("n_posts"),
        F.count_if("located").alias("n_located"),
        F.count_if("mentioned").alias("n_mentioned"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def place_report(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Confident disaster posts per place."""
    names = stored(place_names(posts(spark, data_dir).select("location")), "place-names")
    found = confident_posts(spark, data_dir, model_name, columns=("post_id", "text", "location", "created_at"))
    return place_counts(stored(found.select("post_id", "text", "location", "created_at"), "confident-posts"), names)
