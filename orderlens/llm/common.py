"""Helpers that the corpus operators share: stored intermediates, components, word hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import stored
from orderlens.sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, root, "documents")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node reachable.

    Alternates two rewirings: every node hangs its larger neighbours on its
    smallest neighbour, then its smaller ones.  Both keep connectivity, and the
    edges shrink to one star per component in a logarithmic number of passes.
    Minimums are taken before the shuffle, so a node with very many links costs
    one row per task.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        hung = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = hung.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = stored(small.union(lowest.select("a", F.col("low").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


# Whitespace that separates words, as bytes: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = bytes([9, 10, 11, 12, 13, 32])

# Byte table that lower-cases A-Z and turns every separator into a space.
NORMAL = np.arange(256, dtype=np.uint8)
NORMAL[65:91] += 32
NORMAL[list(SPACES)] = 32


def text_slices(texts: pa.Array, limit: int = 1_000_000):
    """``texts`` as consecutive slices of about ``limit`` bytes, so that work arrays stay small."""
    sizes = np.frombuffer(texts.buffers()[1], np.int32 if pa.types.is_string(texts.type) else np.int64)
    ends = sizes[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def word_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``texts`` (null: none) in normalised form.

    Returns all words' bytes without separators, each word's end in them, and
    for each text the number of words up to and including it, led by 0.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = NORMAL[data]
    inside = data != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    kept = np.concatenate([[0], np.cumsum(inside)])
    starts = np.flatnonzero(first)
    ends = np.append(kept[starts[1:]], kept[-1]) if len(starts) else np.zeros(0, np.int64)
    return data[inside], ends, np.searchsorted(starts, offsets)


def word_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words of ``word_bytes`` as an Arrow array."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, by differences of one running sum."""
    return span_hashes(data, np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else np.zeros(0, np.int64), ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end; spans may overlap."""
    powers = np.full(len(data) + 1, BASE | 1, np.uint64)
    powers[:1] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * powers[:-1], dtype=np.uint64)])
    inverse = np.uint64(pow(BASE | 1, -1, 1 << 64))
    back = np.full(len(data) + 1, inverse, np.uint64)
    back[:1] = 1
    back = np.cumprod(back, dtype=np.uint64)
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def ragged_take(values: list[bytes], index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the 32-bit integers held by ``values[i]`` for each i of ``index``; also the lengths."""
    flat = np.frombuffer(b"".join(values), np.uint32)
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
    starts = np.cumsum(sizes) - sizes
    lengths = sizes[index]
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[index] - (ends - lengths), lengths)
    return flat[places], lengths


class WordCache:
    """Ids of words already encoded in this Python process; emptied when it holds ``limit`` words."""

    def __init__(self, encode, limit: int = 400_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """For each word its ids as packed 32-bit integers."""
        if len(self.known) > self.limit:
            self.known = {}
        missing = [w for w in words if w not in self.known]
        fresh = dict(zip(missing, self.encode(missing)))
        found = [fresh[w] if w in fresh else self.known[w] for w in words]
        self.known |= dict(list(fresh.items())[: self.limit])
        return found
