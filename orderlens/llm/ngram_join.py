"""Near-duplicate documents by exact Jaccard similarity of word n-gram sets.

The join indexes each set by a prefix of its tokens in one global order, rare
tokens first: two sets that are similar enough share some tokens there.  The
order comes from a table of fixed size that counts all tokens by hash bucket.
Tokens that few prefixes hold are indexed singly, and a pair must meet under
several of them.  A set whose prefix holds a frequent token is also indexed by
combinations: every run of ``together`` neighbouring tokens of a prefix
extended so far that similar sets agree on at least one run.  Members of a
large group meet only if a bound on their difference allows the similarity.
Candidates are then verified on their full sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import connected_components, documents, mixed, stored, text_slices, word_bytes, word_hashes


@dataclass(frozen=True)
class Similarity:
    """Sets link when ``scale * |a & b| >= least * |a | b|``; tokens are runs of ``words`` words."""

    words: int = 5
    least: int = 80
    scale: int = 100
    together: int = 3
    shared: int = 3

    def prefix(self, size: int) -> int:
        """Tokens of the prefix in which similar sets share ``shared``, or all they must share if that is less."""
        return min(size, size - -(-self.least * size // self.scale) + self.shared)

    def extended_prefix(self, size: int) -> int:
        """Tokens of the prefix in which a similar set shares ``together`` neighbours.

        At most ``differing`` tokens are in only one of two similar sets.  Each
        breaks the runs of common tokens across it, and shifts the rest by one.
        """
        differing = size * (self.scale - self.least) // self.least
        return self.together * (differing + 1)

    @property
    def small(self) -> int:
        """Sets up to this size may be too short to share a run; they are indexed by single tokens."""
        size = 1
        while self.least * size < self.scale * self.extended_prefix(size):
            size += 1
        return size + self.scale // (self.scale - self.least)


def word_runs(texts: pa.Array, words: int):
    """For slices of ``texts``: hashes of all n-grams (also across texts), of all words, and the texts' word counts."""
    for _, part in text_slices(texts.cast(pa.large_string()).fill_null("")):
        data, ends, counts = word_bytes(part)
        hashes = word_hashes(data, ends)
        grams = hashes.copy()
        for step in range(1, words):
            grams = grams[: len(hashes) - step] if len(hashes) > step else grams[:0]
            grams = mixed(grams) + hashes[step : step + len(grams)]
        yield grams, hashes, counts


def token_sets(texts: pa.Array, words: int):
    """For each text its sorted distinct n-gram hashes; a shorter text is one n-gram, none has none."""
    for grams, hashes, counts in word_runs(texts, words):
        for start, stop in zip(counts[:-1], counts[1:]):
            if stop - start >= words:
                yield np.unique(grams[start : stop - words + 1])
            elif stop > start:
                whole = np.array([stop - start], np.uint64)
                for word in range(start, stop):
                    whole = mixed(whole) + hashes[word : word + 1]
                yield whole
            else:
                yield np.zeros(0, np.uint64)


BUCKETS = 1 << 22  # of the token counts; a table of 8 MB at every corpus size
PART = 1 << 14  # buckets that travel in one row
SKETCH = 8  # 64-bit words of a set's parity sketch


def bucket_of(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(42)).astype(np.int64)


def token_order(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    """For each hash bucket a rank that grows with the number of n-grams in it, over all ``texts`` (id, text).

    Repeats within a text and the few n-grams across two texts count too: any
    order gives the same links, and a good one puts rare tokens first.
    """

    def count(batches):
        total = None
        for batch in batches:
            total = np.zeros(BUCKETS, np.int64) if total is None else total
            for grams, _, _ in word_runs(batch.column(1), similarity.words):
                total += np.bincount(bucket_of(grams), minlength=BUCKETS)
        if total is not None:
            for part, counts in enumerate(total.astype(np.uint32).reshape(-1, PART)):
                yield pa.record_batch([pa.array([part]), pa.array([counts.tobytes()])], ["part", "counts"])

    def add(batches):
        sums = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        for part, counts in sums.items():
            ranks = np.round(1024 * np.log2(counts + 1)).astype(np.uint16)
            yield pa.record_batch([pa.array([part]), pa.array([ranks.tobytes()])], ["part", "ranks"])

    parts = texts.mapInArrow(count, "part long, counts binary").repartition("part").mapInArrow(add, "part long, ranks binary")
    order = np.zeros((BUCKETS // PART, PART), np.uint16)
    for part, ranks in parts.collect():  # 256 rows
        order[part] = np.frombuffer(ranks, np.uint16)
    return order.reshape(-1)


def in_order(tokens: np.ndarray, order: np.ndarray) -> np.ndarray:
    """A sorted token set with the tokens of small buckets first."""
    return tokens[np.argsort(order[bucket_of(tokens)], kind="stable")]


def sketch(tokens: np.ndarray) -> np.ndarray:
    """Parities of the number of tokens in each of 64 * SKETCH classes.

    Two sketches differ in at most as many bits as the sets differ in tokens.
    """
    odd = np.bincount((mixed(tokens) % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def lists(values: list[np.ndarray]) -> pa.Array:
    """Arrow lists of 64-bit integers."""
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def fingerprints(similarity: Similarity, order):
    """Arrow function: id and text to set size, set fingerprint and prefix tokens."""

    def run(batches):
        for batch in batches:
            sizes, prints, prefixes = [], [], []
            for tokens in token_sets(batch.column(1), similarity.words):
                sizes.append(len(tokens))
                prints.append(f"{int(tokens.sum(dtype=np.uint64)):016x}{int(mixed(tokens).sum(dtype=np.uint64)):016x}")
                prefixes.append(in_order(tokens, order.value)[: similarity.prefix(len(tokens))] if len(tokens) else tokens)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.string()), lists(prefixes)], ["id", "size", "print", "prefix"])

    return run


def full_sets(similarity: Similarity, order):
    """Arrow function: id and text to the whole token set in the global order."""

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), lists([in_order(tokens, order.value) for tokens in token_sets(batch.column(1), similarity.words)])], ["id", "tokens"])

    return run


def combinations(similarity: Similarity):
    """Arrow function: id and token set to the set's size, parity sketch and combination keys."""
    small, scale, least = similarity.small, similarity.scale, similarity.least

    def keys(tokens: np.ndarray) -> np.ndarray:
        found = []
        if len(tokens) > small:
            ordered = tokens[: similarity.extended_prefix(len(tokens))]
            runs = ordered
            for step in range(1, similarity.together):
                runs = mixed(runs[:-1]) + ordered[step:]
            found.append(mixed(runs))
        if least * len(tokens) <= scale * small:
            found.append(tokens[: similarity.prefix(len(tokens))])
        return np.concatenate(found)

    def run(batches):
        for batch in batches:
            sets = [np.asarray(tokens.values).view(np.uint64) for tokens in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(1).value_lengths().cast(pa.int64()), lists([sketch(s) for s in sets]), lists([keys(s) for s in sets])], ["id", "size", "sketch", "keys"])

    return run


def alike_in_size(similarity: Similarity):
    """Whether two sets can reach the similarity at all."""
    smaller, larger = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    return similarity.scale * smaller >= similarity.least * larger


def may_be_similar(similarity: Similarity):
    """Whether the parity sketches allow the similarity: they bound the number of tokens in only one set."""
    differing = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH)), F.lit(0))
    return (similarity.scale + similarity.least) * differing <= (similarity.scale - similarity.least) * (F.col("a_size") + F.col("b_size"))


def verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar."""
    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("left")), "a")
    joined = joined.join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("right")), "b")
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return joined.where(similarity.scale * common >= similarity.least * union).select("a", "b")


def pairs_sharing(postings: DataFrame, similarity: Similarity, keys=1) -> DataFrame:
    """Pairs (a < b) of ``postings`` (key, id, size) under at least ``keys`` keys that can be similar by size."""
    a = postings.select("key", F.col("id").alias("a"), F.col("size").alias("a_size"))
    b = postings.select("key", F.col("id").alias("b"), F.col("size").alias("b_size"))
    pairs = a.join(b, "key").where("a < b").where(alike_in_size(similarity))
    met = pairs.groupBy("a", "b").agg(F.count("*").alias("met"), F.max("a_size").alias("a_size"), F.max("b_size").alias("b_size"))
    return met.where(F.col("met") >= keys).select("a", "b")


# Sets that may hold a token for it to count as rare; their pairs are listed outright.
RARE = 32


def similar_sets(docs: DataFrame, similarity: Similarity, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(id, size, rep) of every document with words, and links (a, b) that connect what is similar.

    ``rep`` is the smallest id with the same set.  The links run between such
    ids and join two of them exactly when a chain of similar sets does.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, size long, print string, prefix array<long>"
    order = docs.sparkSession.sparkContext.broadcast(token_order(texts, similarity))
    prints = stored(texts.mapInArrow(fingerprints(similarity, order), schema), "ngram_join")
    classes = prints.where("size > 0").groupBy("print").agg(F.min("id").alias("rep"))
    members = stored(prints.where("size > 0").join(classes, "print").select("id", "size", "rep", F.when(F.col("id") == F.col("rep"), F.col("prefix")).alias("prefix")), "ngram_join")
    single = members.where("id = rep").dropDuplicates(["id"])

    postings = single.select("id", "size", F.explode("prefix").alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    postings = stored(postings.join(shared, "key"), "ngram_join")
    rare = pairs_sharing(postings.where(F.col("sets") <= RARE), similarity, F.least(F.lit(similarity.shared), F.ceil(F.greatest("a_size", "b_size") * similarity.least / similarity.scale)))
    rare = stored(rare, "ngram_join")
    frequent = postings.where(F.col("sets") > RARE).select("id")
    wanted = frequent.union(rare.select("a")).union(rare.select("b")).distinct()
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(full_sets(similarity, order), "id long, tokens array<long>")
    sets = stored(sets, "ngram_join")

    keyed = sets.join(frequent.distinct(), "id", "left_semi")
    keyed = keyed.mapInArrow(combinations(similarity), "id long, size long, sketch array<long>, keys array<long>").select("id", "size", "sketch", F.explode("keys").alias("key"))
    groups = keyed.groupBy("key").agg(F.count("*").alias("sets"), F.min("id").alias("first")).where("sets > 1")
    keyed = stored(keyed.join(groups, "key"), "ngram_join")
    few = pairs_sharing(keyed.where(F.col("sets") <= RARE), similarity)
    stars = keyed.where((F.col("sets") > RARE) & (F.col("id") > F.col("first"))).select(F.col("first").alias("a"), F.col("id").alias("b"))
    links = stored(verified(rare.union(few).union(stars).distinct(), sets, similarity), "ngram_join")

    # Large groups: only members that the links so far leave apart still need comparing.
    large = keyed.where(F.col("sets") > RARE)
    parts = connected_components(links)
    large = large.join(parts, large.id == parts.node, "left").select("key", "id", "size", "sketch", "first", F.coalesce("component", "id").alias("part"))
    heads = large.where("id = first").select("key", F.col("part").alias("head"))
    large = stored(large.join(heads, "key"), "ngram_join")
    outside = large.where("part <> head").select("key", F.col("id").alias("a"), F.col("size").alias("a_size"), F.col("sketch").alias("a_sketch"), F.col("part").alias("a_part"), F.col("head").alias("a_head"))
    inside = large.select("key", F.col("id").alias("b"), F.col("size").alias("b_size"), F.col("sketch").alias("b_sketch"), F.col("part").alias("b_part"))
    rest = outside.join(inside, "key").where("a_part <> b_part and (a < b or b_part = a_head)").where(alike_in_size(similarity) & may_be_similar(similarity))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return members, links.union(verified(rest, sets, similarity))


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Words are runs of non-blank characters with A-Z lower-cased.  A text with
    fewer words than an n-gram is one n-gram; a null, empty or blank text has
    none and links with nothing.  ``component_id`` is the smallest id reachable
    over links, the row's own included.  Rows repeating an id share its
    component; a row without an id is a component of its own (null).
    """
    members, links = similar_sets(docs, similarity, id_col, text_col)
    parts = connected_components(links)
    found = members.join(parts, members.rep == parts.node, "left")
    found = found.groupBy("id").agg(F.max("size").alias("size"), F.min(F.coalesce("component", "rep")).alias("part"))
    ids = docs.select(F.col(id_col).cast("long").alias("doc"))
    joined = ids.join(found, ids.doc == found.id, "left")
    return joined.select(F.col("doc").alias(id_col), F.coalesce("size", F.lit(0).cast("long")).alias("n_shingles"), F.coalesce("part", "doc").alias("component_id"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of corpus documents that share nine tenths of their three-word runs."""
    return near_duplicates(documents(spark, root), Similarity(words=3, least=90))


def without_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all columns stay."""
    groups = near_duplicates(docs, similarity, id_col, text_col)
    dropped = groups.where(F.col(id_col) > F.col("component_id")).select(F.col(id_col).alias("_id")).distinct()
    return docs.join(dropped, docs[id_col].cast("long") == F.col("_id"), "left_anti")
