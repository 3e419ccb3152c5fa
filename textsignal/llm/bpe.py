"""Byte-pair encoding and decoding of whole texts, the long ones in parallel.

A long text is cut into halves, these again, and so on; the pieces are encoded
by different tasks.  Two neighbours are then put together by encoding a window
around their join.  The window grows until it gives, on either side, the same
tokens in the same places as the piece there; what lies between comes from the
window.  The result equals encoding the whole text at once.

Where the tokenizer marks word ends, the words within a piece are encoded one by
one and remembered, as no token of such a tokenizer spans a space.
"""

from __future__ import annotations

import copy
import os
from functools import lru_cache
from string import punctuation
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField
from tokenizers import Tokenizer

from textsignal.llm.tables import map_text_batches, map_texts, written

PIECE_CHARS = 16_384
WINDOW_CHARS = 32
SAME_TOKENS = 2
# Of the words that a task remembers; about 40 MB with their tokens.
CHARS_KEPT = 2_000_000
# Characters that may combine with the one before them: marks, and the later letters of Korean syllables.
_COMBINING = r"[\p{M}\x{1160}-\x{11FF}]"
# All but the apostrophe, which may belong to letters after it.
_END_MARKS = punctuation.replace("'", "")


def _shared_run(a: np.ndarray, a_at: np.ndarray, b: np.ndarray, b_at: np.ndarray) -> list[tuple[int, int]]:
    """Index pairs where ``SAME_TOKENS`` tokens in a row have one id and place in both."""
    _, i, j = np.intersect1d(a_at, b_at, return_indices=True)
    same = [(int(x), int(y)) for x, y in zip(i, j) if a[x] == b[y]]
    rest = set(same)
    return [(x, y) for x, y in same if all((x + k, y + k) in rest for k in range(SAME_TOKENS))]


def _combines(character: str) -> bool:
    """Whether a character may combine with the one before it, as in ``_COMBINING``."""
    return category(character)[0] == "M" or "\u1160" <= character <= "\u11ff"


def _stays_letters(word: str) -> bool:
    """Whether a word is of letters alone, also when normalised; some letters then end in an accent."""
    return normalize("NFC", word).lower().isalpha()


class Bpe:
    """A tokenizer file's encoder and decoder; special tokens are not added."""

    def __init__(self, data: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(data)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, bytes] = {}
        self.known_chars = 0
        special = set(self.tokenizer.get_added_tokens_decoder())
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.marks_words = bool(suffix)
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        self.ends_word = np.zeros(len(self.sizes), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = bool(suffix) and i not in special and token.endswith(suffix)
            self.sizes[i] = len(token.encode() if i in special else token.removesuffix(suffix or ""))

    def _learn(self, words: list[str]) -> None:
        """Encodes new words; those of letters alone in one call, told apart by their last tokens."""
        plain = [w for w in words if w.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, np.int32)
        stops = ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
        if len(stops) == len(plain):
            every = ids.tobytes()
            self.words.update((w, every[a:b]) for w, a, b in zip(plain, [0, *stops], stops))
            words = [w for w in words if not w.isalpha()]
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.words.update((w, np.array(e.ids, np.int32).tobytes()) for w, e in zip(words, encoded))

    def piece(self, text: str) -> np.ndarray:
        """The token ids of a text, encoded in one go."""
        if not self.marks_words:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        words = text.replace("\n", " ").split(" ")
        known = self.words
        new = {w for w in words if w not in known}
        if new:
            self.known_chars += sum(map(len, new))
            if self.known_chars > CHARS_KEPT:
                known.clear()
                new = set(words)
                self.known_chars = sum(map(len, new))
            # Marks that end a word of letters are a part of their own.
            cores = [(w, c) for w in new if (c := w.rstrip(_END_MARKS)) != w and _stays_letters(c)]
            new.difference_update(w for w, _ in cores)
            new.update(p for w, c in cores for p in (c, w[len(c):]) if p not in known)
            self._learn(list(new))
            known.update((w, known[c] + known[w[len(c):]]) for w, c in cores)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)

    def _size(self, text: str) -> int:
        """The bytes that the tokens of a text stand for."""
        return int(self.sizes[self.piece(text)].sum())

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """The ids of ``left + right`` from those of either part."""
        width = WINDOW_CHARS
        while width < max(len(left), len(right)):
            start, end = max(0, len(left) - width), min(width, len(right))
            while start and _combines(left[start]):
                start -= 1
            while end < len(right) and _combines(right[end]):
                end += 1
            before, after = left[start:], right[:end]
            window = self.piece(before + after)
            ends = np.cumsum(self.sizes[window])
            tail = left_ids[-(self._size(before) + 1):]
            tail_at = self._size(before) - np.cumsum(self.sizes[tail][::-1])[::-1]
            head = right_ids[: self._size(after) + 1]
            head_at = np.cumsum(self.sizes[head]) - self._size(after)
            starts = _shared_run(tail, tail_at, window, ends - self.sizes[window]) if start else [(-1, 0)]
            stops = _shared_run(head, head_at, window, ends - (ends[-1] if len(ends) else 0)) if end < len(right) else [(-1, len(window))]
            starts = [s for s in starts if s[1] or not start]
            stops = [s for s in stops if s[1] + SAME_TOKENS < len(window) or end == len(right)]
            if starts and stops and starts[0][1] < stops[-1][1]:
                (i, at), (j, until) = starts[0], stops[-1]
                first = left_ids[: len(left_ids) - len(tail) + i] if i >= 0 else left_ids[:0]
                return np.concatenate([first, window[at:until], right_ids[j:] if j >= 0 else right_ids[:0]])
            width *= 2
        return self.piece(left + right)

    def joined(self, pieces: list[tuple[str, np.ndarray]]) -> np.ndarray:
        """The ids of neighbouring pieces' whole text, put together two by two."""
        while len(pieces) > 1:
            pairs = zip(pieces[::2], pieces[1::2])
            odd = pieces[len(pieces) - len(pieces) % 2:]
            pieces = [(a + b, self.join(a, a_ids, b, b_ids)) for (a, a_ids), (b, b_ids) in pairs] + odd
        return pieces[0][1]


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of numbers in an Arrow column; a null one is empty."""
    values, ends = column.values.to_numpy(), column.offsets.to_pylist()
    return [values[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _loaded(data: str) -> Bpe:
    return Bpe(data)


def _for_task(data: str) -> Bpe:
    """The tokenizer with no words remembered yet, so that they go when the task ends."""
    bpe = copy.copy(_loaded(data))
    bpe.words, bpe.known_chars = {}, 0
    return bpe


def encode(docs: DataFrame, tokenizer_file: str, keep: list[str], text: str = "text", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """The columns ``keep`` and the ``token_ids`` of each whole text.

    ``tokenizer_file`` is a BPE tokenizer of the ``tokenizers`` library, read on
    the driver.  The ids are those of its ``encode`` without added special tokens;
    null counts as empty, and an empty text has none.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        data = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(data)
    ids = StructField("token_ids", ArrayType(IntegerType(), False), False)

    def make_pieces():
        bpe = _for_task(shared.value)
        return lambda t: (bpe.piece(t or ""),)

    def make_joined():
        bpe = _for_task(shared.value)

        def join(parts: pa.ListArray) -> tuple[list[np.ndarray]]:
            pieces = list(zip(parts.values.field("piece").to_pylist(), _lists(parts.values.field("token_ids"))))
            ends = parts.offsets.to_pylist()
            return ([bpe.joined(pieces[a:b]) for a, b in zip(ends, ends[1:])],)

        return join

    length = F.coalesce(F.char_length(F.col(text)), F.lit(0))
    short = map_texts(docs.where(length <= piece_chars), keep, text, [ids], make_pieces)
    long = docs.where(length > piece_chars).select(F.struct(*keep).alias("kept"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    halvings = F.ceil(F.log2(F.char_length("text") / F.lit(piece_chars)))
    size = F.ceil(F.char_length("text") / F.pow(F.lit(2), halvings)).cast("int")
    # What may combine with the last character of a piece stays with it.
    cut = F.regexp_extract_all("text", F.concat(F.lit("(?s).{1,"), size, F.lit(f"}}{_COMBINING}*+")), F.lit(0))
    pieces = written(long.select("kept", "row", F.posexplode(cut).alias("at", "piece")), "pieces")
    encoded = map_texts(pieces, ["kept", "row", "at", "piece"], "piece", [ids], make_pieces)
    parts = F.array_sort(F.collect_list(F.struct("at", "piece", "token_ids")))
    whole = encoded.groupBy("row").agg(F.first("kept").alias("kept"), parts.alias("parts"))
    return short.unionByName(map_text_batches(whole, ["kept"], "parts", [ids], make_joined, cast=None, even=False).select("kept.*", "token_ids"))


def decode(encoded: DataFrame, tokenizer_file: str, keep: list[str], token_ids: str = "token_ids") -> DataFrame:
    """The columns ``keep`` and the ``decoded`` text of each list of ids.

    Special tokens are kept, as in the library's ``decode``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        data = file.read()
    shared = encoded.sparkSession.sparkContext.broadcast(data)

    def make():
        tokenizer = _loaded(shared.value).tokenizer
        return lambda lists: (tokenizer.decode_batch([x.tolist() for x in _lists(lists)], skip_special_tokens=False),)

    return map_text_batches(encoded, keep, token_ids, [StructField("decoded", StringType(), False)], make, cast=None, even=False)
