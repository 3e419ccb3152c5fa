"""Documents that contain benchmark questions, also with other names or numbers.

Texts become templates: numbers (in digits or English words), names and units turn into typed placeholders,
all other words are taken in lower case.  Windows of the templates are hashed
and joined with those of the benchmark.  Where windows agree, each value in the
item's placeholders must have become one value throughout the passage, and at
least half of the words must be the same.  Different values may become equal.  So a question asked again with other
values is found, and an unrelated text of the same shape is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsignal.functions.binding import bound
from textsignal.llm.tables import keyed_by_text, numbered, written

WINDOW_WORDS = 8
MIN_SHARE = 0.3
# A passage of this many words counts whatever share of the item it is.
PASSAGE_WORDS = 20

# Units of measure that become placeholders.
UNITS = (
    "mm cm km mg kg ml lb lbs oz ft mph kmh meter meters metre metres mile miles inch inches foot feet yard yards "
    "gram grams kilogram kilograms pound pounds ounce ounces ton tons liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees"
).split()

_ONES = dict(zip("one two three four five six seven eight nine".split(), range(1, 10)))
_TEENS = dict(zip("ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split(), range(10, 20)))
_TENS = dict(zip("twenty thirty forty fifty sixty seventy eighty ninety".split(), range(20, 100, 10)))
_SCALES = {"hundred": 100, "thousand": 1000, "million": 1000000}
_NUMBERS = {"zero": 0} | _ONES | _TEENS | _TENS | _SCALES


def _spelled_numbers() -> str:
    """A pattern for each word of a spelled-out number, with what joins it to the next."""
    word = lambda of: f"(?:{'|'.join(of)})(?![\\p{{L}}\\p{{M}}\\p{{Nd}}])"
    joined = (
        rf"(?<={'|'.join(_TENS)})[\s-]+(?={word(_ONES)})",
        rf"[\s-]+(?={word(_SCALES)})",
        rf"(?<={'|'.join(_SCALES)})[\s-]+(?:and\s+)?(?={word(_NUMBERS)})",
    )
    return rf"(?i)(?<![\p{{L}}\p{{M}}\p{{Nd}}])(?=[efhmnostz])({word(_NUMBERS)})(?:{'|'.join(joined)})?"


_SPELLED = _spelled_numbers()
_BETWEEN_WORDS = r"(?:[^\p{L}\p{M}\p{Nd}.,]|[.,](?!\p{Nd}))++"


def _words(text: Column) -> Column:
    """The words in order; a spelled-out number is one, such as ``0twenty0five``."""
    return F.array_remove(F.split(F.regexp_replace(text, _SPELLED, "0$1"), _BETWEEN_WORDS), "")


def _value(word: Column) -> Column:
    """The word in lower case, and a spelled-out number in digits."""
    values = F.create_map(*[F.lit(x) for pair in _NUMBERS.items() for x in pair])
    parts = F.transform(F.array_remove(F.split(F.lower(word), "0"), ""), lambda p: F.try_element_at(values, p).cast("double"))
    start = F.struct(F.lit(0.0).alias("done"), F.lit(0.0).alias("open"))

    def add(state: Column, part: Column) -> Column:
        scaled = F.greatest(state["open"], F.lit(1.0)) * part
        return F.struct(
            (state["done"] + F.when(part >= 1000, scaled).otherwise(0.0)).alias("done"),
            F.when(part >= 1000, 0.0).when(part == 100, scaled).otherwise(state["open"] + part).alias("open"),
        )

    number = F.aggregate(parts, start, add, lambda s: F.format_string("%.0f", s["done"] + s["open"]))
    spelled = word.rlike(f"(?i)^(?:0(?:{'|'.join(_NUMBERS)}))+$")
    return F.when(spelled, number).otherwise(F.lower(word))


def _placeholder(word: Column) -> Column:
    """``#`` for a number, ``@`` for a capitalised word, ``%`` for a unit; else null."""
    name = (F.lower(word) != word) & (F.upper(word) != word)
    return F.when(word < ":", "#").when(name, "@").when(word.isin(*UNITS), "%")


def _paired(hashes: Column, apart: int) -> Column:
    """The hash of each element with the one ``apart`` places on."""

    def pair(all_hashes: Column) -> Column:
        rest = F.slice(all_hashes, F.lit(apart + 1), F.size(all_hashes))
        return F.zip_with(F.slice(all_hashes, F.lit(1), F.size(rest)), rest, lambda a, b: F.xxhash64(a, b))

    return bound(hashes, pair)


def template_windows(words: Column) -> Column:
    """The hash of each run of eight words as a template, in order."""
    hashes = F.transform(words, lambda w: F.xxhash64(F.coalesce(_placeholder(w), F.lower(w))))
    return _paired(_paired(_paired(hashes, 1), 2), 4)


def _with_slots(text: Column) -> Column:
    """``(at, window, slot)`` for each window; ``slot`` is the value at its first word.

    It is null where that word is a literal one.
    """
    slot = lambda w: F.when(_placeholder(w).isNotNull(), F.xxhash64(_value(w)))

    def zipped(words: Column) -> Column:
        windows = template_windows(words)
        place = lambda both, i: F.struct(i.alias("at"), both["window"].alias("window"), both["slot"].alias("slot"))
        both = F.arrays_zip(windows.alias("window"), F.transform(words, slot).alias("slot"))
        return F.filter(F.transform(both, place), lambda w: w["window"].isNotNull())

    return bound(_words(text), zipped)


def _templates(benchmark: DataFrame, item_col: str, text: str) -> DataFrame:
    """The benchmark's templates ``(template, windows, items)``.

    Items that differ only in their placeholders' values are one template.  It has
    the windows of one of them, and in ``items`` the ``(item, slots)`` of each; of
    items with equal values, only the one with the smallest id.
    """
    items = benchmark.select(F.col(item_col).alias("item"), _with_slots(F.col(text)).alias("windows"))
    pattern = bound(F.col("windows.slot"), lambda slots: F.transform(slots, lambda s: F.array_position(slots, s)))
    items = items.where(F.size("windows") > 0).withColumn("template", F.xxhash64("windows.window", pattern))
    items = items.groupBy("template", "windows").agg(F.min("item").alias("item"))
    member = F.struct("item", F.col("windows.slot").alias("slots"))
    return items.groupBy("template").agg(F.min_by("windows", "item").alias("windows"), F.collect_list(member).alias("items"))


def _closest_items(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """``passages`` with the ``item`` of their template whose values they share most.

    Passages in which fewer than half of the words are the item's are left out.
    Where items are equally close, the one closest to the whole text is taken, and
    then the one with the smallest id.
    """
    items = templates.select("template", F.inline("items"))
    equal = F.filter("places", lambda p: F.get(F.col("slots"), p["item_at"]) == p["slot"])
    same = F.col("found") - F.size("places") + F.size(equal)
    close = passages.join(items, "template").withColumn("same", same).where(F.col("same") * 2 >= F.col("found"))
    in_text = F.sum("same").over(Window.partitionBy("row", "template", "item"))
    order = Window.partitionBy("row", "template", "shift").orderBy(F.desc("same"), F.desc("in_text"), "item")
    close = close.select("row", "template", "shift", "total", "found", "same", "item", in_text.alias("in_text"))
    return close.withColumn("rank", F.row_number().over(order)).where("rank = 1")


def _leaks(
    rows: DataFrame, text: Column, benchmark: DataFrame, item_col: str, item_text: str, min_share: float
) -> DataFrame:
    """``(row, item, share)`` for each benchmark item found; one ``row`` has one text."""
    templates = written(_templates(benchmark, item_col, item_text), "benchmark-templates")
    windows = templates.select(
        "template", F.size("windows").alias("total"), F.inline("windows").alias("item_at", "window", "item_slot")
    )
    known = windows.select("window").distinct()
    touched = rows.select("row", F.explode(template_windows(_words(text))).alias("window")).join(known, "window")
    touched = written(touched.select("row").distinct(), "touched")
    matches = rows.join(touched, "row").dropDuplicates(["row"]).select("row", F.inline(_with_slots(text))).join(windows, "window")
    place = F.when(F.col("item_slot").isNotNull(), F.struct("item_at", "item_slot", "slot"))
    # "One" is often no number, and then stays where the numbers change.
    still_one = lambda p: (p["item_slot"] == p["slot"]) & (p["slot"] == F.xxhash64(F.lit("1")))
    passages = matches.groupBy("row", "template", "total", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.count("*").alias("found"), F.collect_list(place).alias("places")
    )
    changed = F.filter("places", lambda p: ~still_one(p))
    pairs = F.array_distinct(F.transform(changed, lambda p: F.struct(p["item_slot"].alias("item_slot"), p["slot"].alias("slot"))))
    one_value_each = bound(pairs, lambda all_pairs: F.size(F.array_distinct(all_pairs["item_slot"])) == F.size(all_pairs))
    consistent = _closest_items(passages.where(one_value_each), templates)
    leaks = consistent.groupBy("row", "item", "total").agg(F.sum("found").alias("found"), F.max("found").alias("longest"))
    share = F.least(F.col("found") / F.col("total"), F.lit(1.0))
    enough = (share >= min_share) | (F.col("longest") > PASSAGE_WORDS - WINDOW_WORDS)
    return leaks.where(enough).select("row", "item", share.alias("share"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """``id_col``, ``item_col`` and ``share`` for each benchmark item in a document.

    ``share`` is the part of the item's windows found with consistent values.  It is
    at least ``min_share``, or less where a passage of 20 words is found.  A repeated row gives its findings again.  Null and
    empty texts, and texts and items of fewer than eight words, match nothing.
    Of items that differ only in their values, the closest is reported, and of
    equally close ones that with the smallest id.
    """
    rows = numbered(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), "searched")
    leaks = written(_leaks(rows, F.col("doc.text"), benchmark, item_col, item_text, min_share), "leaks")
    found = rows.select("row", F.col("doc.id").alias(id_col)).join(leaks, "row")
    return found.select(id_col, F.col("item").alias(item_col), "share")


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """The documents in which no benchmark item is found, with all columns.

    Each row is judged by its own text, as in :func:`find_leaks`.
    """
    rows = keyed_by_text(docs, text)
    leaks = _leaks(rows, F.col("doc")[text], benchmark, item_col, item_text, min_share).select("row").distinct()
    return rows.join(written(leaks, "leaks"), "row", "left_anti").select("doc.*")
