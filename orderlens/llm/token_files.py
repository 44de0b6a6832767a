"""Token ids of a corpus in a compact binary file format, and reading them back.

A token file is a Parquet file whose rows are segments: the ids of consecutive
documents in one binary value.  A segment splits its ids into blocks of 256.
Each block subtracts its smallest id, packs the differences at the bit width
that fits nine tenths of them, and lists the rest as exceptions.  The index of
block starts allows reading a span of ids without unpacking what precedes it.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import WordCache, documents, ragged_take, text_slices, word_array, word_bytes
from orderlens.session import scratch_path

BLOCK, LANES = 256, 4
MAGIC = b"PFR1"
PERCENTILE = 0.9
HEAD = struct.Struct("<4sII")


def pack(ids: np.ndarray) -> bytes:
    """A segment: header, per block its minimum, width and exception count, packed words, exceptions."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if count else 0, np.uint32)
    values[:count] = ids
    values = values.reshape(blocks, BLOCK)
    lowest = values.min(axis=1, initial=2**32 - 1).astype(np.uint32)
    deltas = values - lowest[:, None]
    fitting = np.partition(deltas, int(BLOCK * PERCENTILE), axis=1)[:, int(BLOCK * PERCENTILE)] if blocks else np.zeros(0)
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    outside = (deltas.astype(np.uint64) >> widths[:, None].astype(np.uint64)) > 0
    row, place = np.nonzero(outside)
    high = deltas[row, place] >> widths[row].astype(np.uint32)
    high = np.where(widths[row] > 31, 0, high).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * LANES)])
    words = np.zeros(starts[-1], np.uint64)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        width = int(width)
        lanes = np.ascontiguousarray((deltas[chosen].astype(np.uint64) & np.uint64((1 << width) - 1)).reshape(-1, 64).T)
        packed = np.zeros((width, lanes.shape[1]), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            packed[word] |= lanes[i] << np.uint64(shift)
            if shift + width > 64:
                packed[word + 1] |= lanes[i] >> np.uint64(64 - shift)
        at = starts[chosen][:, None] + np.arange(width * LANES)
        words[at] = packed.T.reshape(len(chosen), -1)
    exceptions = np.bincount(row, minlength=blocks).astype(np.uint16)
    parts = [lowest, widths, exceptions, words, place.astype(np.uint8), high]
    return HEAD.pack(MAGIC, count, len(row)) + b"".join(p.tobytes() for p in parts)


def unpack(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a segment; only the blocks that hold them are unpacked."""
    magic, count, listed = HEAD.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("not a token segment")
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.zeros(0, np.uint32)
    blocks, at = -(-count // BLOCK), HEAD.size
    lowest = np.frombuffer(segment, np.uint32, blocks, at)
    widths = np.frombuffer(segment, np.uint8, blocks, at := at + 4 * blocks)
    exceptions = np.frombuffer(segment, np.uint16, blocks, at := at + blocks)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * LANES)])
    words = np.frombuffer(segment, np.uint64, starts[-1], at := at + 2 * blocks)
    place = np.frombuffer(segment, np.uint8, listed, at := at + 8 * len(words))
    high = np.frombuffer(segment, np.uint32, listed, at + listed)
    first, last = start // BLOCK, -(-stop // BLOCK)
    deltas = np.zeros((last - first, BLOCK), np.uint32)
    own = widths[first:last]
    for width in np.unique(own[own > 0]):
        chosen = np.flatnonzero(own == width)
        width = int(width)
        packed = words[starts[first + chosen][:, None] + np.arange(width * LANES)].reshape(-1, width)
        packed = np.ascontiguousarray(packed.T)
        lanes = np.empty((64, packed.shape[1]), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            lanes[i] = packed[word] >> np.uint64(shift)
            if shift + width > 64:
                lanes[i] |= packed[word + 1] << np.uint64(64 - shift)
        deltas[chosen] = (lanes & np.uint64((1 << width) - 1)).T.reshape(len(chosen), BLOCK)
    listed_to = np.concatenate([[0], np.cumsum(exceptions.astype(np.int64))])
    held = slice(listed_to[first], listed_to[last])
    row = np.repeat(np.arange(last - first), exceptions[first:last])
    deltas[row, place[held]] |= high[held] << own[row].astype(np.uint32)
    ids = (deltas + lowest[first:last, None]).reshape(-1)
    return ids[start - first * BLOCK : stop - first * BLOCK]


# A word of small Latin letters, then full stops or commas: the tokenizer splits it between the two.
PLAIN = re.compile("([a-zß-öø-ÿ]*)([.,]*)")


@cache
def word_encoder(path: str) -> WordCache:
    """Ids of single words by the tokenizer at ``path``, which never joins text across white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    # Letters that the byte-level vocabulary uses for bytes: printable ones stand for themselves.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    letters = {b: chr(b if b in printable else next(hidden)) for b in range(256)}
    direct = tokenizer.encode("Zü,x").ids == [k.id for t in ("zü", ",", "x") for k in model.tokenize("".join(letters[b] for b in t.encode()))]

    def encode(words: list[bytes]) -> list[bytes]:
        found, rest = [b""] * len(words), []
        for i, word in enumerate(words):
            text = word.decode().lower()
            plain = direct and PLAIN.fullmatch(text)
            if plain:
                parts = [p if p.isascii() else "".join(map(letters.get, p.encode())) for p in plain.groups() if p]
                ids = [k.id for p in parts for k in model.tokenize(p)]
                found[i] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                rest.append(i)
        if rest:
            encoded = tokenizer.encode_batch([words[i].decode() for i in rest], add_special_tokens=False)
            for i, one in zip(rest, encoded):
                found[i] = struct.pack(f"<{len(one.ids)}I", *one.ids)
        return found

    return WordCache(encode)


def encode_texts(texts: pa.Array, encoder: WordCache, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts``, each text closed by ``end_id``; and the number of ids of each."""
    data, ends, counts = word_bytes(texts)
    words = word_array(data, ends).dictionary_encode()
    values = [*encoder(words.dictionary.to_pylist()), struct.pack("<I", end_id)]
    index = np.insert(words.indices.to_numpy(), counts[1:], len(values) - 1)
    ids, lengths = ragged_take(values, index)
    through = np.concatenate([[0], np.cumsum(lengths)])
    return ids, np.diff(through[counts + np.arange(len(counts))])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to ``path`` in ascending id order.

    A null or empty text holds the end id alone.  Rows that repeat an id follow
    one another, ordered by text; a null id comes first.
    """

    def segments(batches):
        from pyspark import TaskContext

        shard, offset = TaskContext.get().partitionId(), 0
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for start, part in text_slices(batch.column(1).cast(pa.large_string()).fill_null(""), 8_000_000):
                ids, sizes = encode_texts(part, encoder, end_id)
                names = batch.column(0).slice(start, len(part))
                whole = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
                yield pa.record_batch(
                    [pa.array([shard], pa.int32()), pa.array([offset], pa.int64()), whole(names, pa.int64()), whole(sizes, pa.int64()), pa.array([pack(ids)], pa.binary())],
                    ["shard", "offset", "ids", "sizes", "segment"],
                )
                offset += len(ids)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    schema = "shard int, offset long, ids array<long>, sizes array<long>, segment binary"
    ordered.mapInArrow(segments, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, visit, schema: str) -> DataFrame:
    """(shard, doc_id, start, n_tokens, *visit(ids)) per document of the token files at ``path``.

    ``visit`` gets one document's ids and returns a tuple of values for the
    columns of ``schema``; ``start`` counts the ids of all documents before it.
    """
    kinds = [f.dataType for f in spark.createDataFrame([], schema).schema.fields]

    def documents_of(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        for batch in batches:
            for row in range(batch.num_rows):
                ids = unpack(batch.column(4)[row].as_py())
                names, sizes = batch.column(2)[row].values, np.asarray(batch.column(3)[row].values)
                ends = np.cumsum(sizes)
                seen = [visit(ids[end - size : end]) for size, end in zip(sizes, ends)]
                columns = [pa.array(column, to_arrow_type(kind)) for column, kind in zip(zip(*seen), kinds)]
                shard = pa.array(np.full(len(sizes), batch.column(0)[row].as_py(), np.int32))
                yield pa.record_batch(
                    [shard, names, pa.array(ends - sizes + batch.column(1)[row].as_py()), pa.array(sizes), *columns],
                    [f"c{i}" for i in range(4 + len(columns))],
                )

    files = spark.read.schema("shard int, offset long, ids array<long>, sizes array<long>, segment binary").parquet(path)
    found = files.mapInArrow(documents_of, f"shard int, doc_id long, start long, n_tokens long, {schema}")
    # One row per shard: how many ids lie in the shards before it.
    totals = files.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(F.broadcast(totals), "shard").withColumn("start", F.col("start") + F.col("before")).drop("before")


def checksum(ids: np.ndarray) -> tuple[int]:
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def token_file_report(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token files and return each document's place and checksum as read back.

    ``tokenizer`` defaults to the word vocabulary in the folder named by the
    environment variable TOKENIZER_DIR.
    """
    path = scratch_path(spark, "token_files")
    write_token_files(documents(spark, root), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path, checksum, "ids_crc32 long").drop("shard")
