"""Remove passages that repeat across documents, found by hashing runs of sentences.

A span is a run of consecutive sentences, at least two, that holds at least
``words`` words.  The shortest one that starts at each sentence and the shortest
one that ends there are hashed: together they cover every sentence of a longer
run.  A sentence of ``ALONE`` words is also a span by itself, whatever surrounds
it.  Spans are joined over the whole corpus.  Every sentence under a span that an earlier document holds
(by id), or that occurs earlier in the same document, is removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, mixed, stored

# A sentence runs to a full stop, question or exclamation mark before white space, or to a line end.
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?!\s|$)[^.!?\n]*)*(?:[.!?]+|\n|$)\s*")
SHORTEST = 20
ALONE = 50  # words of a sentence that is a span without its neighbours


def sentence_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each sentence ends, its hash (letter case of A-Z and spacing aside) and its number of words."""
    parts = SENTENCE.findall(text)
    words = [part.encode().lower().split() for part in parts]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(w)) for w in words), np.uint64, len(parts))
    return np.cumsum([len(p) for p in parts], dtype=np.int64), hashes, np.fromiter(map(len, words), np.int64, len(parts))


def spans(hashes: np.ndarray, sizes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and hash of the shortest long enough runs from and up to every sentence, and of long sentences.

    Spans are in text order, each listed once.
    """
    through = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(len(sizes))
    after = np.maximum(np.searchsorted(through, through[:-1] + words), places + 2)
    before = np.minimum(np.searchsorted(through, through[1:] - words, "right") - 1, places - 1)
    onward = (after <= len(sizes)) & (sizes > 0)
    back = (before >= 0) & (sizes > 0)
    back[back] = sizes[before[back]] > 0
    alone = sizes >= max(words, ALONE)
    runs = np.concatenate([np.stack([places, after], 1)[onward], np.stack([before, places + 1], 1)[back], np.stack([places, places + 1], 1)[alone]])
    starts, ends = np.unique(runs, axis=0).T
    found = np.zeros(len(starts), np.uint64)
    for step in range(int((ends - starts).max(initial=0))):
        inside = starts + step < ends
        found[inside] = mixed(found[inside]) + hashes[starts[inside] + step]
    return starts, ends, mixed(found)


def first_places(found: np.ndarray) -> np.ndarray:
    """Whether each span is the first of its kind in the document."""
    first = np.zeros(len(found), bool)
    first[np.unique(found, return_index=True)[1]] = True
    return first


def span_rows(words: int):
    """Arrow function: (id, text) to one row per document, the hashes of its different spans."""

    def run(batches):
        for batch in batches:
            held = []
            for text in batch.column(1):
                _, hashes, sizes = sentence_hashes(text.as_py() or "")
                held.append(np.unique(spans(hashes, sizes, words)[2]).view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(h) for h in held])]).astype(np.int32)
            flat = np.concatenate(held) if held else np.zeros(0, np.int64)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["id", "spans"])

    return run


def cleaned(words: int):
    """Arrow function: (row, id, text, spans held by earlier documents) to the row and its remaining text."""

    def run(batches):
        for batch in batches:
            texts, removed, total = [], [], []
            for text, earlier in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                ends, hashes, sizes = sentence_hashes(text or "")
                starts, stops, found = spans(hashes, sizes, words)
                gone = ~first_places(found)
                if earlier.is_valid:
                    gone |= np.isin(found, np.asarray(earlier.values).view(np.uint64))
                cover = np.zeros(len(ends) + 1, np.int64)
                np.add.at(cover, starts[gone], 1)
                np.add.at(cover, stops[gone], -1)
                covered = np.cumsum(cover[:-1]) > 0
                if covered.any():
                    begins = np.concatenate([[0], ends[:-1]])
                    text = "".join(text[a:b] for a, b in zip(begins[~covered], ends[~covered]))
                texts.append(text)
                removed.append(int(covered.sum()))
                total.append(int((sizes > 0).sum()))
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64()), pa.array(total, pa.int64())], ["row", "text", "removed", "sentences"])

    return run


def without_repeated_spans(docs: DataFrame, words: int = SHORTEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, plus ``n_sentences`` and ``n_removed``.

    The document with the smallest id keeps a passage.  Null and empty texts
    stay as they are.  Rows that repeat an id count as one document and keep
    what they share; a null id never holds the first copy of anything.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    held = texts.mapInArrow(span_rows(words), "id long, spans array<long>").select("id", F.explode("spans").alias("span"))
    held = stored(held, "repeated_spans")
    firsts = held.groupBy("span").agg(F.count("*").alias("times"), F.min("id").alias("first")).where("times > 1").select("span", "first")
    later = held.join(firsts, "span").where("id is null or first is null or id > first")
    later = later.groupBy(F.coalesce("id", F.lit(-(2**63))).alias("_id")).agg(F.collect_set("span").alias("_spans"))
    others = [c for c in docs.columns if c != text_col]
    packed = docs.select(F.struct(*[F.col(c) for c in others]).alias("row"), F.col(text_col).alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("_id"))
    packed = packed.join(later, "_id", "left").select("row", "text", F.col("_spans").alias("spans"))
    row = packed.schema["row"].dataType.simpleString()
    found = packed.mapInArrow(cleaned(words), f"row {row}, text string, removed long, sentences long")
    columns = [F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    return found.select(*columns, F.col("sentences").alias("n_sentences"), F.col("removed").alias("n_removed"))


def repeated_span_report(spark: SparkSession, root: str) -> DataFrame:
    """Corpus documents without the passages that earlier documents hold."""
    return without_repeated_spans(documents(spark, root).select("doc_id", "text"))
