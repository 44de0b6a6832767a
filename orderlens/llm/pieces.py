"""SentencePiece encoding and decoding as a streaming best-path search.

The encoder reads a text once and keeps, for each of the last few positions,
the piece that ends there on the best path and a pointer to where it starts.
No piece is longer than the window, so older positions cannot be reached any
more; as soon as all paths that are still alive run through one boundary, the
ids before it are final and leave the window.

For vocabularies built by pair merges the best path to a position is the one
whose neighbouring pieces would not have been merged differently.  Each
position has exactly one, so the result equals the library's own encoding.
"""

from __future__ import annotations

import os
import struct
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import WordCache, documents, ragged_take, text_slices

SPACE = "▁"  # the visible mark that vocabularies use for a space


class Vocabulary:
    """Pieces of a SentencePiece model with their ids and merge ranks."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.endings = {piece[i:] for piece in self.ids for i in range(len(piece))}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surfaces = [b""] * size
        for piece, i in self.ids.items():
            self.surfaces[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([byte])
        self.fitting: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` after merging its best-ranked neighbours again and again, the leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(ranks)
            if best == -np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether the two pieces stay side by side when their joined text is encoded."""
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) > 1_000_000:
                self.fitting.clear()
            joined = self.ids.get(left + right)
            known = self.fitting[left, right] = joined is None and self.merged(left + right) == [left, right]
        return known


class StreamingEncoder:
    """Encodes text that arrives in parts; ``feed`` and ``finish`` return the ids that became final."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.text = ""  # from the last final boundary on
        self.last = [""]  # for each position of ``text``: the piece that ends there on its path
        self.settled = ""  # the last final piece

    def feed(self, text: str) -> list[int]:
        vocabulary, last = self.vocabulary, self.last
        pieces, endings, fitting, window = vocabulary.ids, vocabulary.endings, vocabulary.fitting, 2 * vocabulary.longest
        found, held, end = [], self.text + text, len(self.text)
        while end < len(held):
            end += 1
            best, start = None, end - 1
            while start >= 0 and (piece := held[start:end]) in endings:
                if piece in pieces and (before := last[start]) is not None:
                    before = before or self.settled
                    fits = not before or fitting.get((before, piece))
                    if fits or fits is None and vocabulary.fits(before, piece):
                        best = piece
                        break
                start -= 1
            last.append(best)
            alone = best is None and held[end - 1] not in pieces
            if alone:
                # A character outside the vocabulary stands alone and ends every path before it.
                last[end] = held[end - 1]
            if alone or end >= window:
                self.text = held[:end]
                found += self.commit(end if alone else self.converged())
                held, end = self.text + held[end:], len(self.text)
        self.text = held
        return found

    def converged(self) -> int:
        """The last boundary that the paths of all positions still in reach run through."""
        alive = {i for i in range(len(self.text) - self.vocabulary.longest + 1, len(self.text) + 1) if self.last[i] is not None}
        while len(alive) > 1:
            latest = max(alive)
            alive.remove(latest)
            alive.add(latest - len(self.last[latest]))
        return alive.pop()

    def commit(self, boundary: int) -> list[int]:
        """Ids of the path to ``boundary``; what lies before it leaves the window."""
        found, at = [], boundary
        while at:
            piece = self.last[at]
            i = self.vocabulary.ids.get(piece)
            found.append([i] if i is not None else [self.vocabulary.byte_ids[b] for b in piece.encode()])
            at -= len(piece)
        if boundary:
            self.settled = self.last[boundary] if self.last[boundary] in self.vocabulary.ids else ""
            self.text = self.text[boundary:]
            del self.last[:boundary]
            self.last[0] = ""
        return [i for ids in reversed(found) for i in ids]

    def finish(self) -> list[int]:
        """Ids of what is left; the encoder is then ready for another text."""
        found = self.commit(len(self.text))
        self.settled = ""
        return found


@cache
def piece_encoder(path: str) -> tuple[Vocabulary, WordCache, np.ndarray]:
    """The vocabulary, an encoder of text runs, and which two bytes can meet inside a piece."""
    vocabulary = Vocabulary(path)
    stream = StreamingEncoder(vocabulary)

    def encode(runs: list[bytes]) -> list[bytes]:
        found = []
        for run in runs:
            ids = stream.feed(run.decode().replace(" ", SPACE)) + stream.finish()
            found.append(struct.pack(f"<{len(ids)}I", *ids))
        return found

    meeting = np.zeros((256, 256), bool)
    meeting[128:, :] = meeting[:, 128:] = True
    for piece in vocabulary.surfaces:
        meeting[list(piece[:-1]), list(piece[1:])] = True
    return vocabulary, WordCache(encode), meeting


def encode_pieces(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``texts`` and the number of ids of each.

    Every path has a boundary between two characters that no piece holds side
    by side, such as before a space.  Texts are cut there, and equal runs are
    encoded once.
    """
    _, encoder, meeting = piece_encoder(path)
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 32)  # every text starts with a space
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    first = np.ones(len(data), bool)
    first[1:] = ~meeting[data[:-1], data[1:]]
    first[offsets[:-1][filled]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts, len(data)).astype(np.int64)
    runs = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
    ids, lengths = ragged_take(encoder(runs.dictionary.to_pylist()), runs.indices.to_numpy())
    through = np.concatenate([[0], np.cumsum(lengths)])
    return ids, np.diff(through[np.searchsorted(starts, offsets)])


def decode_pieces(ids: np.ndarray, sizes: np.ndarray, path: str) -> pa.Array:
    """The texts whose ids are ``ids``, ``sizes`` of them each."""
    surfaces = pa.array(piece_encoder(path)[0].surfaces, pa.large_binary())
    pieces = surfaces.take(pa.array(ids.astype(np.int64)))
    ends = np.frombuffer(pieces.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
    bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[: bounds[-1]] if len(ids) else np.zeros(0, np.uint8)
    filled = np.diff(bounds) > 0
    data = np.delete(data, bounds[:-1][filled])  # the space that every text started with
    bounds = (bounds - np.concatenate([[0], np.cumsum(filled)])).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def default_model() -> str:
    """The 32,000-piece vocabulary in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_piece_ids(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, n_pieces, restored) for every row of ``docs``.

    ``ids`` encodes the whole text; ``restored`` tells whether decoding gives it
    back.  Null and empty texts have no ids.  Repeated rows are encoded each.
    """
    path = model or default_model()

    def encode(batches):
        for batch in batches:
            for start, part in text_slices(batch.column(1).cast(pa.large_string()).fill_null(""), 4_000_000):
                ids, sizes = encode_pieces(part, path)
                back = decode_pieces(ids, sizes, path)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids.view(np.int32)))
                same = pa.compute.equal(back, part)
                yield pa.record_batch([batch.column(0).slice(start, len(part)), lists, pa.array(sizes), same], ["id", "ids", "n_pieces", "restored"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(encode, f"id {kind}, ids array<int>, n_pieces long, restored boolean")
    return found.withColumnRenamed("id", id_col)


def decode_table(encoded: DataFrame, model: str | None = None, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with a column ``text_col``: the text of each row's ids; null ids give null."""
    path = model or default_model()

    @F.pandas_udf("string")
    def decoded(ids):
        held = [np.zeros(0, np.int32) if i is None else np.asarray(i, np.int32) for i in ids]
        texts = decode_pieces(np.concatenate(held) if held else np.zeros(0, np.int32), np.array([len(i) for i in held], np.int64), path)
        return texts.to_pandas().where(ids.notna(), None)

    return encoded.withColumn(text_col, decoded(F.col(ids_col)))


def piece_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every corpus document, checked by decoding them."""
    return with_piece_ids(documents(spark, root))
