"""Toxicity scores from compression distances between two zstandard dictionaries.

One dictionary holds ordinary text, the other what sets toxic text apart.  Each
run of letters in a document is a window, whatever signs surround it: written out as its overlapping four-letter
pieces, it is compressed with either dictionary.  A window that the toxic
dictionary compresses much better points to toxic text, also when only the stem
of a word is shared.  A document's largest distances give its score, with
thresholds calibrated on labelled documents that neither dictionary has seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, stored, text_slices, word_array, word_bytes
from orderlens.sources.tables import read_table

SHORTEST = 4  # letters of a run that can be a window
PIECE = 4  # letters of the pieces a window is written in
ORDINARY_WORDS = 60_000  # most frequent ordinary words, samples of the ordinary dictionary
ORDINARY_BYTES = 65_536
TOXIC_WORDS = 5_000  # words most typical of toxic text, content of the toxic dictionary
SEEN = 3  # times that toxic documents must hold a piece for it to count as typical
TIMES = 20  # how much more frequent it must be there than in ordinary ones
LARGEST = 5  # distances of a document that enter its score
LABELLED = 20_000  # labelled documents to learn from at most


LETTERS = re.compile(rf"[^\W\d_]{{{SHORTEST},}}")


def letters(word: bytes) -> list[str]:
    """The long enough runs of letters in a word."""
    return LETTERS.findall(word.decode())


def text_runs(texts: pa.Array, runs_of) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs that ``runs_of`` finds in the words of ``texts``, and which text holds which.

    Returns the runs, the text and the run of each pair (a repeated run counts
    once in a text), and the number of words of each text.
    """
    data, ends, counts = word_bytes(texts)
    words = word_array(data, ends).dictionary_encode()
    index = words.indices.to_numpy()
    held = [runs_of(word) for word in words.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, held), np.int64, len(held))
    numbers: dict[str, int] = {}
    flat = np.array([numbers.setdefault(run, len(numbers)) for runs in held for run in runs], np.int64)
    at = np.flatnonzero(sizes[index] > 0)
    text, word = np.searchsorted(counts, at, "right") - 1, index[at]
    times = sizes[word]
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    run = flat[np.repeat((np.cumsum(sizes) - sizes)[word], times) + step]
    size = max(1, len(numbers))
    pairs = np.unique(np.repeat(text, times) * size + run)
    return list(numbers), pairs // size, pairs % size, np.diff(counts)


def window(word: str) -> bytes:
    """``^idi idio diot iot$`` for ``idiot``: equal stems become long equal stretches."""
    word = f"^{word}$"
    return "".join(word[i : i + PIECE] + " " for i in range(len(word) - PIECE + 1)).encode()


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and the calibration of document features to a score."""

    ordinary: bytes
    toxic: bytes
    mean: tuple[float, ...] = ()
    scale: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()
    share: float = 0.0

    def score(self, features: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.full(len(features), self.share)
        scaled = np.c_[(features - self.mean) / self.scale, np.ones(len(features))]
        return 1 / (1 + np.exp(-np.clip(scaled @ np.array(self.weights), -50, 50)))


class Distances:
    """Distance of runs of letters between the two dictionaries, remembered within a task."""

    def __init__(self, model: ToxicityModel):
        plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        kinds = ((model.ordinary, zstandard.DICT_TYPE_AUTO), (model.toxic, zstandard.DICT_TYPE_RAWCONTENT))
        held = [zstandard.ZstdCompressionDict(content, dict_type=kind) if content else None for content, kind in kinds]
        self.ordinary, self.toxic = (zstandard.ZstdCompressor(level=3, dict_data=d, **plain).compress for d in held)
        self.known: dict[str, int] = {}

    def __call__(self, run: str) -> int:
        distance = self.known.get(run)
        if distance is None:
            if len(self.known) > 300_000:
                self.known.clear()
            text = window(run)
            distance = self.known[run] = max(0, len(self.ordinary(text)) - len(self.toxic(text)))
        return distance

    def telling(self, word: bytes) -> list[str]:
        """The runs of letters in a word that the toxic dictionary compresses better."""
        return [run for run in letters(word) if self(run)]


def text_features(texts: pa.Array, distances: Distances) -> np.ndarray:
    """Per text: its largest distances, their sum, and the logarithm of its words."""
    runs, text, run, sizes = text_runs(texts, distances.telling)
    value = np.array([distances(r) for r in runs], np.int64)[run]
    order = np.lexsort((-value, text))
    text, value = text[order], value[order]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    top = np.zeros((len(texts), LARGEST))
    top[text[rank < LARGEST], rank[rank < LARGEST]] = value[rank < LARGEST]
    return np.c_[top, top[:, :3].sum(axis=1), np.log1p(sizes)]


def features_of(rows: DataFrame, model: ToxicityModel, finish, schema: str) -> DataFrame:
    """Apply ``finish(id array, features)`` to every row of (id, text)."""

    def run(batches):
        distances = Distances(model)
        for batch in batches:
            for start, part in text_slices(batch.column(1).cast(pa.large_string()).fill_null("")):
                yield finish(batch.column(0).slice(start, len(part)), text_features(part, distances))

    return rows.mapInArrow(run, schema)


def word_documents(batches):
    """Number of toxic and of ordinary documents that hold each run of letters, per batch of (text, toxic)."""
    for batch in batches:
        for start, part in text_slices(batch.column(0).cast(pa.large_string()).fill_null("")):
            runs, text, run, _ = text_runs(part, letters)
            toxic = batch.column(1).slice(start, len(part)).to_numpy()[text]
            tables = [np.bincount(run[toxic == kind], minlength=len(runs)) for kind in (1, 0)]
            yield pa.record_batch([pa.array(runs, pa.string()), *map(pa.array, tables)], ["word", "toxic", "ordinary"])


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from (id, text, toxic 0 or 1); two thirds give the dictionaries, one third calibrates them.

    Without toxic or without ordinary documents the score is the share of toxic ones.
    """
    labelled = stored(labelled.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(3))), "toxicity")
    shares = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    total = sum(shares.values())
    seen = labelled.where("part < 2").select("text", "toxic").mapInArrow(word_documents, "word string, toxic long, ordinary long")
    words = stored(seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "toxicity")
    rate = TIMES * shares.get(1, 0) / max(1, shares.get(0, 0))
    telling = (F.col("toxic") >= SEEN) & (F.col("toxic") >= rate * F.col("ordinary"))
    framed = F.concat(F.lit("^"), "word", F.lit("$"))
    pieces = F.transform(F.sequence(F.lit(1), F.length(framed) - PIECE + 1), lambda i: F.substring(framed, i, F.lit(PIECE)))
    pieces = words.select("word", "toxic", "ordinary", F.explode(pieces).alias("piece"))
    stems = pieces.groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).where(telling).select("piece")
    typical = pieces.where(F.col("toxic") >= rate * F.col("ordinary")).join(stems, "piece").groupBy("word").agg(F.max("toxic").alias("toxic"))
    typical = [r.word for r in typical.orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).collect()]
    common = [r.word for r in words.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS).collect()]
    plain = ToxicityModel(b"", b"", share=shares.get(1, 0) / max(1, total))
    if not typical or not common:
        return plain
    samples = [window(w) for w in common]
    if sum(map(len, samples)) > 8 * ORDINARY_BYTES:
        ordinary = zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    else:  # too little text to choose from: all of it, the most frequent words last
        ordinary = b"".join(reversed(samples))
    model = ToxicityModel(ordinary, b"".join(window(w) for w in reversed(typical)))

    def rows(labels, features):
        return pa.record_batch([labels, pa.array(list(features), pa.list_(pa.float64()))], ["toxic", "features"])

    seen = features_of(labelled.where("part = 2").select("toxic", "text"), model, rows, "toxic int, features array<double>").toPandas()
    if seen.toxic.nunique() < 2:
        return plain
    features, toxic = np.stack(seen.features), seen.toxic.to_numpy(float)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    scaled, weights = np.c_[(features - mean) / scale, np.ones(len(features))], np.zeros(features.shape[1] + 1)
    for _ in range(25):  # Newton steps of a logistic regression with a small penalty
        chance = 1 / (1 + np.exp(-np.clip(scaled @ weights, -50, 50)))
        bend = (scaled * (chance * (1 - chance))[:, None]).T @ scaled + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, scaled.T @ (toxic - chance) - 0.1 * weights)
    return ToxicityModel(model.ordinary, model.toxic, tuple(mean), tuple(scale), tuple(weights), plain.share)


def labelled_texts(docs: DataFrame, labels: DataFrame, learn=None, limit: int = LABELLED) -> DataFrame:
    """(id, text, toxic) of at most ``limit`` labelled documents, chosen evenly by a hash of their ids.

    ``learn`` is a condition on doc_id; rows without an id or a label are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    known = known.where(learn) if learn is not None else known
    known = known.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").alias("text"))
    return texts.join(F.broadcast(known), "id")  # at most ``limit`` rows


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) for every row of ``docs``; whole texts are read.

    Null and empty texts get the score of a text without any telling word.
    """
    schema = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()

    def rows(ids, features):
        score = model.score(features)
        return pa.record_batch([ids, pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return features_of(texts, model, rows, f"id {schema}, score double, predicted int").withColumnRenamed("id", id_col)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Score every corpus document; a quarter of the documents never enters the model."""
    docs = documents(spark, root)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit(labelled_texts(docs, read_table(spark, root, "labels"), ~held_out))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the classifier, fitted on ``labels``, does not call toxic; all columns stay.

    Each row is judged and kept or dropped where it is read, so no text is moved.
    Where the labels are too few to tell toxic from ordinary texts, all rows stay.
    """
    model = fit(labelled_texts(docs, labels))
    if not model.weights:
        return docs
    place = docs.columns.index(text_col)

    def run(batches):
        distances = Distances(model)
        for batch in batches:
            for start, part in text_slices(batch.column(place).cast(pa.large_string()).fill_null("")):
                kept = model.score(text_features(part, distances)) < threshold
                yield batch.slice(start, len(part)).filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
