"""A corpus pipeline: from raw documents to tokens for language-model training.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs,
data_dir)`` that works on all that the step before kept; all but the last return
the columns of ``docs``.  ``run`` writes each step's result as Parquet to the
shared work space and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm import bpe, decontaminate, jobs, lines, simhash
from textsignal.llm.tables import numbered, written
from textsignal.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier doesn't reject."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    scored = jobs.scored_quality(rows, read_table(spark, data_dir, "labels"))
    return scored.where(F.col("score") >= jobs.GOOD_SCORE).select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that repeat earlier ones."""
    return lines.remove_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = numbered(docs, "undeduplicated")
    groups = simhash.near_duplicates(rows.select("row", "doc.text"), id_col="row")
    repeated = written(groups.where("row <> component_id").select("row"), "near-duplicates")
    return rows.join(repeated, "row", "left_anti").select("doc.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no benchmark question."""
    return decontaminate.remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and what they decode to."""
    file = jobs.tokenizer_file()
    encoded = bpe.encode(docs, file, ["doc_id", "lang", "source"])
    return bpe.decode(encoded, file, ["doc_id", "lang", "source", "token_ids"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the documents in ``data_dir`` that pass all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
