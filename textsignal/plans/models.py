"""Jobs that score or encode posts with Python-side or learned models.

``classify_with_fallback`` scores with a lexicon evaluated in Python that
refuses texts holding a marker word, to show that a failing row is set to
the defaults without touching the other rows of its batch.
``tokenize_text`` encodes posts for a transformer with the vocabulary table.
``train_text_classifier`` learns a classifier and scores posts it has not seen.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.operators import learned
from textsignal.operators.partitioning import spread
from textsignal.operators.inference import ModelSpec, PythonLexicon, classify_with_model
from textsignal.operators.tokenize import encode_texts, load_vocab
from textsignal.plans.posts import DEFAULT_MODEL, classify_text, lexicon, posts
from textsignal.sources.tables import read_table
from textsignal.sources.workspace import run_folder


def python_lexicon_spec(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, fail_word: str | None = None) -> ModelSpec:
    """A spec for the named lexicon model evaluated in Python."""
    m = lexicon(spark, data_dir, model_name)
    factory = functools.partial(PythonLexicon, dict(m.terms), m.bias, m.max_tokens, fail_word)
    return ModelSpec(
        key=f"python-lexicon:{m.name}:{fail_word}:{hash(m.terms)}",
        factory=factory,
        batch_size=256,
        positive_label=m.positive_label,
        negative_label=m.negative_label,
        threshold=m.threshold,
    )


def classify_with_fallback(
    spark: SparkSession,
    data_dir: str,
    fail_word: str = "ablaze",
    on_error: str = "default",
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Posts scored by a model that fails on ``fail_word``; failed rows take
    class 0, confidence 0.0 and status ``error``."""
    spec = python_lexicon_spec(spark, data_dir, model_name, fail_word)
    src = spread(posts(spark, data_dir).select("post_id", "text").filter(F.col("text").isNotNull()))
    scored = classify_with_model(src, spec, "text", on_error=on_error)
    return scored.select("post_id", "text", "prediction", "confidence", "status", "disaster_label")


def tokenize_text(spark: SparkSession, data_dir: str, max_length: int = 512) -> DataFrame:
    """WordPiece input ids and attention mask for every post with text."""
    vocab = load_vocab(read_table(spark, data_dir, "vocab"))
    src = spread(posts(spark, data_dir).select("post_id", "text").filter(F.col("text").isNotNull()))
    return encode_texts(src, vocab, "text", max_length).select("post_id", "input_ids", "attention_mask")


def classify_with_bundle(spark: SparkSession, data_dir: str, bundle_folder: str) -> DataFrame:
    """Posts scored with a saved transformer classifier and adapter.

    Needs a bundle folder and the transformer libraries on the workers.
    """
    from textsignal.operators.transformer import TransformerBundle, bundle_spec

    spec = bundle_spec(TransformerBundle(bundle_folder))
    src = spread(posts(spark, data_dir).select("post_id", "text").filter(F.col("text").isNotNull()))
    scored = classify_with_model(src, spec, "text")
    return scored.select("post_id", "text", "prediction", "confidence", "status", "disaster_label")


HELD_OUT_PART = 5


def train_text_classifier(spark: SparkSession, data_dir: str, model_folder: str | None = None) -> DataFrame:
    """Held-out posts scored by a classifier learned from all others.

    The labels are the lexicon's classes.  The classifier sees texts and labels
    only, is saved as a new version of ``model_folder`` and scores from there.
    """
    folder = model_folder or run_folder(spark, "text-classifier")
    labelled = classify_text(spark, data_dir).select("post_id", "text", F.col("prediction").alias("label"))
    held_out = F.col("post_id") % HELD_OUT_PART == 0
    version = learned.save(spark, learned.train(labelled.where(~held_out)), folder)
    scored = learned.predict(labelled.where(held_out), learned.load(spark, folder, version))
    return scored.select("post_id", "label", "prediction", "confidence")
