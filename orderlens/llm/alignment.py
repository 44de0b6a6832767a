"""Align two tokenizers over a corpus: which ids of one cover the same bytes as which of the other.

Copies are common in corpora, so texts are first shuffled by their full content
and each distinct text is encoded and aligned once, weighted by its number of
copies.  Distinct texts are held in blocks that list each pair of ids once: pair
counts are added up over blocks, sent back to the blocks that hold the pair, and
the measures of each text are joined to all documents that hold it.

Both tokenizers always start a token at a space that follows a non-blank
character.  Texts are cut there, unless the space ends the text, and the short pieces, of which a corpus holds
few different ones, are encoded once in each task.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from dataclasses import dataclass
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, stored, text_slices

BLOCK_BYTES = 8_000_000
CUT = re.compile(r"(?<=\S) (?!\Z)")  # a closing space stays with its piece: an empty piece would encode to nothing
REMEMBERED = 300_000  # pieces of text whose alignment a task remembers
LONGEST = 64  # characters of a piece worth remembering
SHIFT = 32  # a pair of ids is held as a << SHIFT | b

BLOCKS = (
    "block long, digests array<binary>, copies array<long>, sizes array<int>, groups array<string>, "
    "ends array<int>, index array<int>, times array<int>, pairs array<long>, held array<long>"
)
MEASURES = "digest binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Piece(NamedTuple):
    """Alignment of one piece of text: token numbers, id groups as text, and linked pairs with repeats."""

    sizes: tuple[int, int, int]
    groups: str
    pairs: list[int]


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes pieces of text with a byte-level vocabulary (a) and a SentencePiece model (b)."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings inside a text are ordinary text
        letters = byte_letters()
        names = self.a.get_vocab()
        self.a_bytes = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            if all(c in letters for c in name):
                self.a_bytes[i] = bytes(letters[c] for c in name)
        self.b = SentencePieceProcessor(model_file=piece_path)
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())
        ]
        self.a_sizes, self.b_sizes = (list(map(len, held)) for held in (self.a_bytes, self.b_bytes))
        self.names = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))
        self.known: dict[str, Piece | None] = {}

    def __call__(self, pieces: list[str]) -> list[Piece | None]:
        """Alignment of each piece, written without its leading space; None where the bytes differ."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = [p for p in pieces if p not in self.known]
        encoded = zip(self.a.encode_batch([" " + p for p in fresh], add_special_tokens=False), self.b.encode(fresh, num_threads=1))
        found = {p: self.align((" " + p).encode(), a.ids, b) for p, (a, b) in zip(fresh, encoded)}
        aligned = [found[p] if p in found else self.known[p] for p in pieces]
        self.known |= {p: piece for p, piece in found.items() if len(p) <= LONGEST}
        return aligned

    def align(self, content: bytes, a: list[int], b: list[int]) -> Piece | None:
        if b"".join([self.a_bytes[i] for i in a]) != content or b"".join([self.b_bytes[i] for i in b]) != content:
            return None
        names = self.names
        if len(a) == 1 or len(b) == 1:  # one group, all linked
            group = ",".join([names[i] for i in a]) + "|" + ",".join([names[i] for i in b])
            return Piece((len(a), len(b), 1), group, [i << SHIFT | j for i in a for j in b])
        groups, pairs = [], []
        i = j = a_from = b_from = 0
        ahead = self.a_sizes[a[0]] - self.b_sizes[b[0]]  # bytes by which a's current token ends later
        while True:
            pairs.append(a[i] << SHIFT | b[j])
            if ahead > 0:
                j += 1
                ahead -= self.b_sizes[b[j]]
            elif ahead < 0:
                i += 1
                ahead += self.a_sizes[a[i]]
            else:
                i, j = i + 1, j + 1
                groups.append(",".join([names[k] for k in a[a_from:i]]) + "|" + ",".join([names[k] for k in b[b_from:j]]))
                if i == len(a):
                    return Piece((len(a), len(b), len(groups)), ";".join(groups), pairs)
                a_from, b_from = i, j
                ahead = self.a_sizes[a[i]] - self.b_sizes[b[j]]


@cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def repeated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def align_block(texts: list[str], copies: np.ndarray, align: Aligner, summary) -> dict:
    """Columns of ``BLOCKS`` for distinct texts and their numbers of copies, without block and digests."""
    numbers: dict[str, int] = {}
    cut = [[numbers.setdefault(p, len(numbers)) for p in CUT.split(text)] for text in texts]
    pieces = align(list(numbers))
    groups = [piece.groups if piece else None for piece in pieces]
    named = [[groups[p] for p in held] for held in cut]
    good = np.array([None not in held for held in named], bool)
    named = [summary(";".join(held)) if ok else "" for held, ok in zip(named, good)]

    lengths = np.array([len(held) if ok else 0 for held, ok in zip(cut, good)], np.int64)
    flat = np.fromiter((p for held, ok in zip(cut, good) if ok for p in held), np.int64, lengths.sum())
    sizes = np.array([piece.sizes if piece else (0, 0, 0) for piece in pieces], np.int64).reshape(-1, 3)
    text = np.repeat(np.arange(len(texts)), lengths)
    totals = np.stack([np.bincount(text, sizes[flat, k], len(texts)) for k in range(3)], axis=1).astype(np.int32)

    # Each piece's pairs as places in the block's list of pairs, then each text's, once with their number.
    links = [piece.pairs if piece else [] for piece in pieces]
    counts = np.fromiter(map(len, links), np.int64, len(links))
    pairs, place = np.unique(np.fromiter(chain.from_iterable(links), np.int64, counts.sum()), return_inverse=True)
    held, times = np.unique(text * len(pieces) + flat, return_counts=True)
    of, piece = held // len(pieces), held % len(pieces)
    key = np.repeat(of, counts[piece]) * max(1, len(pairs)) + place[repeated_ranges((np.cumsum(counts) - counts)[piece], counts[piece])]
    key, index = np.unique(key, return_inverse=True)
    times = np.bincount(index, np.repeat(times, counts[piece]), len(key)).astype(np.int32)
    of, index = key // max(1, len(pairs)), key % max(1, len(pairs))
    documents_with = np.bincount(index, copies[of], len(pairs)).astype(np.int64)
    return {
        "sizes": totals.ravel(), "groups": named, "ends": np.searchsorted(of, np.arange(len(texts)), "right").astype(np.int32),
        "index": index.astype(np.int32), "times": times, "pairs": pairs, "held": documents_with,
    }


def sha256_hex(groups: str) -> str:
    return hashlib.sha256(groups.encode()).hexdigest()


def pair_measures(held: pa.Table, known: pa.Table) -> pa.Table:
    """One block's texts with their measures; ``known`` has the corpus count of each of its pairs."""
    if not len(held):
        return pa.table({name: pa.array([], kind) for name, kind in _arrow_measures()})
    place = known["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = known["n"].to_numpy(), known["best"].to_numpy(zero_copy_only=False)
    column = lambda name: held[name].combine_chunks()[0].values
    index, times, ends = (column(name).to_numpy() for name in ("index", "times", "ends"))

    def total(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])

    sizes = column("sizes").to_numpy().reshape(-1, 3).astype(np.int64)
    values = [column("digests"), *sizes.T, total(times.astype(np.int64)), total(times * best[index]), total(times * count[index]), column("groups")]
    return pa.table({name: pa.array(v, kind) if isinstance(v, np.ndarray) else v for v, (name, kind) in zip(values, _arrow_measures())})


def _arrow_measures() -> list[tuple[str, pa.DataType]]:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    return [(name, kinds[kind]) for name, kind in (field.split() for field in MEASURES.split(", "))]


@dataclass(frozen=True)
class CorpusAlignment:
    """``measures``: one row per document.  ``pairs``: (a, b, n, best), the documents that hold each linked pair."""

    measures: DataFrame
    pairs: DataFrame


def align_corpus(
    docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text", summary=sha256_hex
) -> CorpusAlignment:
    """Align both tokenizations of every text of ``docs``.

    Token ends shared by both tokenizers cut a text into groups; tokens link
    when their bytes overlap.  ``n_best`` counts a text's links whose pair is
    held by as many documents as any pair of the same a id, ``count_sum`` adds up
    those numbers.  ``groups`` is ``summary`` of the groups written as
    ``a1,a2|b1;a3|b2``: their SHA-256, or themselves with ``str``.  Texts that are
    null or empty, or that either vocabulary cannot write without loss, have
    zeros and an empty string.  Repeated rows and ids each get their row; other
    columns are ignored.
    """
    digest = F.unhex(F.sha2(F.col(text_col).cast("binary"), 256))
    texts = docs.where(F.length(text_col) > 0).groupBy(F.col(text_col).alias("text")).agg(F.count("*").alias("copies"))

    def run(batches):
        align = aligner(byte_path, piece_path)
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        for batch in batches:
            for start, part in text_slices(batch.column(0).cast(pa.large_string()), BLOCK_BYTES):
                held, copies = part.to_pylist(), batch.column(1).slice(start, len(part)).to_numpy()
                found = align_block(held, copies, align, summary)
                digests = [hashlib.sha256(text.encode()).digest() for text in held]
                kinds = {"groups": pa.string(), "pairs": pa.int64(), "held": pa.int64()}
                rest = [one(values, kinds.get(name, pa.int32())) for name, values in found.items()]
                names = ["block", "digests", "copies", *found]
                yield pa.record_batch([pa.array([uuid.uuid4().int >> 65]), one(digests, pa.binary()), one(copies, pa.int64()), *rest], names)

    blocks = stored(texts.mapInArrow(run, BLOCKS), "alignment")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "pair")).select("block", "place", "pair.*")
    counted = stored(listed.groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("n")), "alignment")
    a_id = F.shiftright("pair", SHIFT)
    most = counted.groupBy(a_id.alias("a")).agg(F.max("n").alias("most"))  # one row per id of the vocabulary
    counted = counted.withColumn("a", a_id).join(most, "a").select("pair", "a", "n", (F.col("n") == F.col("most")).alias("best"))
    counted = stored(counted, "alignment")

    known = listed.select("block", "place", F.col("pairs").alias("pair")).join(counted, "pair").select(F.col("block").alias("of"), "place", "n", "best")
    narrow = blocks.drop("copies", "pairs", "held")
    told = stored(narrow.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(pair_measures, MEASURES), "alignment")

    own = docs.select(F.col(id_col), digest.alias("digest"))
    numbers = [c for c in told.columns if c not in ("digest", "groups")]
    measures = own.join(told, "digest", "left").select(
        id_col, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("groups", F.lit("")).alias("groups")
    )
    pairs = counted.select("a", F.col("pair").bitwiseAND((1 << SHIFT) - 1).alias("b"), "n", "best")
    return CorpusAlignment(measures, pairs)


def alignment_report(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every corpus document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_corpus(documents(spark, root), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return found.measures.withColumnRenamed("groups", "groups_sha256")
