"""The corpus jobs by name: functions of ``(spark, data_dir)``.

Each reads the whole tables of the data folder it needs, applies one operator
of this package with production settings and returns a row per document, or
per finding where its docstring says so.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm import bpe, decontaminate, infill, language, lines, pii, quality, secrets, simhash, toxicity, urls, vectors
from textsignal.llm.exact import DigestIndex
from textsignal.llm.tables import written
from textsignal.sources.tables import read_table
from textsignal.sources.workspace import run_folder

TOKENIZER = "word_bpe_49k.json"
GOOD_SCORE = 0.3
TOXIC_SCORE = 0.5
# Hosts and paths that pages are kept out or let in by.
URL_ENTRIES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _held_out(parts: int, which: int) -> Column:
    """True for the documents kept apart from learning; false for a null id."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
    return F.coalesce(part == which, F.lit(False))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their SimHash (16 hex digits) and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their number of tokens and digests of the ids and the decoded text."""
    file = tokenizer_file()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), file, ["doc_id"])
    decoded = bpe.decode(encoded, file, ["doc_id", "token_ids"])
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their predicted language, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", _held_out(3, 1).alias("held_out"))
    prototypes = language.fit_prototypes(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return language.identify_languages(docs, prototypes, ["doc_id", "held_out"])


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the one that stays of those with equal text, by a new index."""
    path = run_folder(spark, "digest-index")
    index = DigestIndex(spark, "digest_index_" + path.rpartition("-")[2], path)
    found = index.add(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def scored_quality(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns of ``rows`` but the text, with the ``score`` learned from ``labels``."""
    keep = [c for c in rows.columns if c != "text"]
    stats = written(quality.text_statistics(rows, keep), "text-statistics")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(quality.FOLDS)).cast("int").alias("fold")
    labelled = stats.where(~_held_out(5, 0)).join(known, "doc_id").select("statistics", "label", fold)
    return quality.score(stats, quality.fit(labelled))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their quality score, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = scored_quality(docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each benchmark item found in a document; clean documents have none."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the personal data in them: counts and digest of the plain, and all spans."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"), ["doc_id"])
    plain = F.filter("spans", lambda s: ~s["disguised"])
    return found.select(
        "doc_id", *[_count(plain, k) for k in pii.KINDS], F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that repeat earlier ones, and ``lines_removed``."""
    return lines.remove_repeated_lines(read_table(spark, data_dir, "documents"), removed="lines_removed")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the secrets in them: counts and digest of known forms, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *[_count(known, k) for k in ("assign", "access", "hex")],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their toxicity score, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~_held_out(5, 0)))
    scored = toxicity.score(docs, model, ["doc_id"])
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    made = infill.rearrange(read_table(spark, data_dir, "documents"), ["doc_id"])
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with the entry of the URL list that decides on them."""
    entries = spark.createDataFrame(URL_ENTRIES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, data_dir, "pages"), entries, ["page_id"])


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as codes of eight entries, with their error and that of all vectors of their label."""
    made = vectors.compress(read_table(spark, data_dir, "embeddings"), ["vec_id", "label"])
    codes = written(made.codes, "vector-codes")
    totals = written(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    digest = hashlib.sha256(",".join(map(str, made.codebooks.ravel())).encode()).hexdigest()
    return codes.join(totals, codes["label"].eqNullSafe(totals["label"])).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
