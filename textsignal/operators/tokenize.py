"""WordPiece encoding of texts as model input ids.

The vocabulary is a table (``token_id``, ``token``).  It is a fixed model
asset, so after a size check it is collected once and shipped to the
executors inside the UDF closure; each Python worker builds one tokenizer
from it and reuses it for every Arrow batch.

The encoding is BERT's: lower-case, accents removed, control characters
dropped, split on white space, punctuation and CJK ideographs as words of
their own, then greedy longest-match WordPiece with ``##`` continuations; a
word that cannot be cut fully, or is longer than 100 characters, becomes the
unknown token.  Ids are ``[CLS]``, the first ``max_length - 2`` pieces, then
``[SEP]``.  Special-token strings inside a text are not treated as special.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

# Largest vocabulary shipped to the executors.
MAX_VOCAB = 1_000_000
MAX_WORD_CHARS = 100

_TOKENIZERS: dict[str, object] = {}

_ENCODED = StructType(
    [
        StructField("input_ids", ArrayType(IntegerType())),
        StructField("attention_mask", ArrayType(IntegerType())),
    ]
)


def load_vocab(vocab: DataFrame) -> dict[str, int]:
    """The vocabulary table as a token -> id mapping, after a size check."""
    n = vocab.count()
    if n > MAX_VOCAB:
        raise ValueError(f"vocabulary of {n} entries exceeds {MAX_VOCAB}")
    return {r["token"]: int(r["token_id"]) for r in vocab.select("token", "token_id").collect()}


def build_tokenizer(vocab: dict[str, int], max_length: int = 512):
    """A WordPiece tokenizer with BERT's normalisation and special ids."""
    from tokenizers import Tokenizer, normalizers, pre_tokenizers, processors
    from tokenizers.models import WordPiece

    tok = Tokenizer(WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=MAX_WORD_CHARS))
    tok.normalizer = normalizers.BertNormalizer(
        clean_text=True, handle_chinese_chars=True, strip_accents=True, lowercase=True
    )
    tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tok.post_processor = processors.BertProcessing(
        ("[SEP]", vocab["[SEP]"]), ("[CLS]", vocab["[CLS]"])
    )
    tok.enable_truncation(max_length)
    return tok


def encode_texts(df: DataFrame, vocab: dict[str, int], text_col: str = "text", max_length: int = 512) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` for every row's text.

    A null text gives null arrays.
    """
    from textsignal.sources.workspace import ship_package

    ship_package(df.sparkSession)
    key = hashlib.sha1(repr(sorted(vocab.items())).encode()).hexdigest() + f":{max_length}"
    items = dict(vocab)

    @F.pandas_udf(_ENCODED)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tok = _TOKENIZERS.get(key)
        if tok is None:
            tok = build_tokenizer(items, max_length)
            _TOKENIZERS[key] = tok
        for texts in batches:
            present = [i for i, t in enumerate(texts) if t is not None and not pd.isna(t)]
            ids: list = [None] * len(texts)
            masks: list = [None] * len(texts)
            if present:
                encs = tok.encode_batch([texts.iloc[i] for i in present])
                for i, e in zip(present, encs):
                    ids[i] = list(e.ids)
                    masks[i] = list(e.attention_mask)
            yield pd.DataFrame({"input_ids": ids, "attention_mask": masks})

    enc = encode(F.col(text_col).cast("string"))
    return df.withColumn("_enc", enc).select(
        *df.columns, F.col("_enc.input_ids").alias("input_ids"), F.col("_enc.attention_mask").alias("attention_mask")
    )
