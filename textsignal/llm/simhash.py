"""Near-duplicate documents by SimHash fingerprints and a binary trie.

A fingerprint has a bit set where more than half of the text's word shingles
have it set in their 64-bit hash.  Documents whose fingerprints differ in few
bits are linked, and the links are followed to whole groups.

Finding the links is a self-join of a binary trie: pairs of nodes are walked
down together, the bits in which they differ are added up, and a pair is
dropped once it exceeds the allowed distance.  To spread the trie over tasks,
fingerprints are grouped by blocks of bits: with at most ``k`` differing bits,
two fingerprints agree entirely on one of ``k + 1`` blocks.  A group too large
for one task is cut again by blocks of its remaining bits, which loses no
link, and ends at the latest when so few bits remain that a group cannot be
large.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_intdigest

from textsignal.llm.components import components
from textsignal.llm.tables import map_texts, written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
GROUP_ROWS = 1024
BUCKET_ROWS = 20_000
PAIRS_AT_ONCE = 1_000_000
BLOCK_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_LOW_BITS = np.uint64(0x0101010101010101)


def _word_blocks(text: bytes, width: int) -> Iterator[list[bytes]]:
    """The words in lists that share ``width - 1`` words with the next."""
    carried: list[bytes] = []
    at = 0
    while at < len(text):
        end = at + BLOCK_BYTES
        gap = _SPACE.search(text, end) if end < len(text) else None
        end = gap.start() if gap else len(text)
        words = carried + text[at:end].split()
        yield words
        carried = words[len(words) - width + 1:] if len(words) >= width else words
        at = end


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, from bit 0 up."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.empty((8, 8), np.int64)
    for k in range(8):
        lanes = ((padded >> np.uint64(k)) & _LOW_BITS).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[:, k] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 without words."""
    counts, total, words = np.zeros(64, np.int64), 0, []
    for words in _word_blocks((text or b"").lower(), width):
        if len(words) < width:
            continue
        joined = b" ".join(words)
        ends = list(accumulate(len(w) + 1 for w in words))
        hashes = [xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[width - 1:])]
        counts += _bit_counts(np.array(hashes, np.uint64))
        total += len(hashes)
    if not total:
        if not words:
            return 0
        counts, total = _bit_counts(np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)), 1
    bits = np.packbits(2 * counts > total, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` and the ``fingerprint`` of each whole text."""
    field = StructField("fingerprint", LongType(), False)
    return map_texts(docs, keep, text, [field], lambda: lambda t: (fingerprint(t, width),), cast="binary")


def _cut(mask: int, parts: int) -> list[int]:
    """The mask extended by each of ``parts`` blocks of its unset bits."""
    free = [i for i in range(64) if not mask >> i & 1]
    blocks = np.array_split(np.array(free, object), parts)
    masks = [mask | sum(1 << int(i) for i in block) for block in blocks]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _grouped(prints: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """``(fingerprint, mask)``: those equal under a mask are a group.

    Any two fingerprints within ``max_bits`` share a group, and no group has
    more than ``group_rows`` members, unless it has too few free bits to cut.
    """
    spark = prints.sparkSession
    masks, rest, done = [0], prints.withColumn("mask", F.lit(0).cast("long")), None
    while masks:
        finer = [(m, n) for m in masks for n in _cut(m % (1 << 64), max_bits + 1)]
        steps = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        rows = written(rest.join(steps, "mask").select("fingerprint", F.col("finer").alias("mask")), "masks")
        group = [F.col("mask"), F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part")]
        large = rows.groupBy(*group).count().where(F.col("count") > group_rows).select("mask", "part")
        large = written(large, "large-groups")
        masks = [r.mask for r in large.select("mask").distinct().collect()]
        masks = [m for m in masks if 64 - (m % (1 << 64)).bit_count() > max_bits + 1]
        if not masks:
            return rows if done is None else done.union(rows)
        match = [rows.mask == large.mask, rows.fingerprint.bitwiseAND(rows.mask) == large.part]
        small = rows.join(large, match, "left_anti")
        done = small if done is None else done.union(small)
        rest = rows.join(large, match, "left_semi")
    return done


def _joined(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs within ``max_bits``, by walking node pairs of tries.

    ``prints`` is sorted within each range ``[start, end)``, which is the root
    of a trie; a node is a range that shares its leading bits.
    """
    a0, a1 = starts, ends
    b0, b1 = starts, ends
    apart = np.zeros(len(starts), np.int8)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(63, -1, -1):
        ones = np.concatenate([[0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - ones[a1] + ones[a0], b1 - ones[b1] + ones[b0]
        other = a0 != b0
        a0, a1, b0, b1, apart = (
            np.concatenate(x)
            for x in (
                (a0, am, a0, am[other]),
                (am, a1, am, a1[other]),
                (b0, bm, bm, b0[other]),
                (bm, b1, b1, bm[other]),
                (apart, apart, apart + 1, apart[other] + 1),
            )
        )
        alive = (a0 < a1) & (b0 < b1) & (apart <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        leaves = alive & (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[leaves], b0[leaves]
        near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
        found.append((i[near], j[near]))
        alive &= ~leaves
        a0, a1, b0, b1, apart = a0[alive], a1[alive], b0[alive], b1[alive], apart[alive]
        if not len(a0):
            break
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each index is linked to, over any steps."""
    root = np.arange(size)
    while True:
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        if np.array_equal(low, high):
            return root
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def trie_links(prints: np.ndarray, parts: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``max_bits`` in each part.

    A set that is linked throughout gives one link per member, not all pairs.
    """
    order = np.lexsort((prints, parts))
    prints, parts = prints[order], parts[order]
    starts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]]))
    ends = np.concatenate([starts[1:], [len(parts)]])
    several = ends - starts > 1
    starts, ends = starts[several], ends[several]
    work = np.cumsum((ends - starts) ** 2) // PAIRS_AT_ONCE
    links = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
    for chunk in np.unique(work):
        i, j = _joined(prints, starts[work == chunk], ends[work == chunk], max_bits)
        root = _roots(len(prints), i, j)
        moved = np.flatnonzero(root != np.arange(len(root)))
        links.append((prints[moved], prints[root[moved]]))
    return np.concatenate([x for x, _ in links]), np.concatenate([y for _, y in links])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``fingerprint`` values."""
    grouped = _grouped(prints, max_bits, group_rows)
    buckets = max(grouped.count() // BUCKET_ROWS, prints.sparkSession.sparkContext.defaultParallelism, 1)
    part = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = trie_links(rows["fingerprint"].to_numpy().view(np.uint64), rows["part"].to_numpy(), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    keyed = grouped.select("fingerprint", part.alias("part"))
    return keyed.groupBy(F.pmod("part", F.lit(buckets)).alias("bucket")).applyInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable over
    links of at most ``max_bits`` differing bits, the document's own included.
    Null and blank texts have fingerprint 0 and link like any other; repeated
    rows stay repeated; a null id never becomes a component's id unless all of
    its ids are null; an empty table gives an empty result.
    """
    prints = written(
        fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), ["id"], "text", width), "fingerprints"
    )
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("fingerprint"), max_bits, group_rows))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
