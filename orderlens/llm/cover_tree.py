"""Near-duplicate embeddings by a dual traversal of a cover tree.

The tree's levels are nested sets of centres whose radii halve from level to
level.  It is fitted on a bounded sample; every vector then goes to its leaf,
and each leaf gets the radius that really covers its vectors.  A traversal of
pairs of nodes drops those whose balls are too far apart for any link.  The
vectors of the remaining leaf pairs are compared exactly, block by block.
Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import connected_components, stored
from orderlens.sources.tables import read_table

SAMPLE = 4096  # vectors the tree is fitted on at most
LEAF = 64  # sampled vectors below which a node is not split, and the least its parts hold on average
BLOCK = 2048  # vectors of a leaf that are compared together at least
BLOCKS = 16  # into which all vectors would be dealt, as long as a block stays below BLOCK_BYTES
BLOCK_BYTES = 1 << 24
CELLS = 1 << 22  # cosines that a task holds at once


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CoverTree:
    """Nested centres over unit vectors; nodes are numbered, node 0 is the root."""

    def __init__(self, sample: np.ndarray):
        self.centres, self.children = [sample[0]], [[]]
        open_nodes = [(0, np.arange(len(sample)), 1.0)]
        while open_nodes:
            node, held, radius = open_nodes.pop()
            if len(held) < 2 * LEAF or radius < 1e-3:
                continue
            left, groups, centre = held, [], self.centres[node]
            while len(left) and len(groups) * LEAF <= len(held):
                near = np.linalg.norm(sample[left] - centre, axis=1) <= radius
                groups.append((centre, left[near]))
                left = left[~near]
                centre = sample[left[0]] if len(left) else centre
            if len(left) or len(groups) < 2 and radius < 0.1:
                # Too scattered at this radius: the node stays whole.
                continue
            for centre, part in groups:
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), part, radius / 2))
                self.centres.append(centre)
                self.children.append([])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each vector, by the nearest centre on every level, and the distance to its centre."""
        place = np.zeros(len(vectors), np.int64)
        for node, below in enumerate(self.children):  # parents have smaller numbers
            held = np.flatnonzero(place == node)
            if below and len(held):
                centres = np.stack([self.centres[c] for c in below])
                place[held] = np.array(below)[np.argmax(vectors[held] @ centres.T, axis=1)]
        return place, np.linalg.norm(vectors - np.stack(self.centres)[place], axis=1)

    def close_leaves(self, radii: dict[int, float], reach: float) -> list[tuple[int, int]]:
        """Pairs of leaves (a <= b) whose balls come within ``reach``, by dual traversal from the root."""
        cover = [radii.get(n, -np.inf) for n in range(len(self.centres))]
        for node in reversed(range(len(self.centres))):
            for c in self.children[node]:
                cover[node] = max(cover[node], cover[c] + float(np.linalg.norm(self.centres[c] - self.centres[node])))
        found, pairs = [], [(0, 0)]
        while pairs:
            a, b = pairs.pop()
            if np.linalg.norm(self.centres[a] - self.centres[b]) > cover[a] + cover[b] + reach + 1e-9:
                continue
            if not self.children[a] and not self.children[b]:
                found.append((min(a, b), max(a, b)))
                continue
            tops = [(x, y) for x in self.children[a] or [a] for y in self.children[b] or [b]]
            pairs += [(x, y) for x, y in tops if a != b or x <= y]
        return sorted(set(found))


def block_size(vectors: int, length: int) -> int:
    """Vectors per block: every vector travels once per block it meets, so blocks grow with the table."""
    return max(BLOCK, min(-(-vectors // BLOCKS), BLOCK_BYTES // (8 * length)))


def linked(left: pd.DataFrame, right: pd.DataFrame, least: float, same: bool) -> pd.DataFrame:
    """Per vector of two blocks: how many rows it links with in the other, and the smallest id of its component here.

    Links are counted and joined strip by strip, so their number doesn't matter for memory.
    """
    a, b = np.stack(left.vector), np.stack(right.vector)
    held = left if same else pd.concat([left, right])
    ids, copies, shift = held.id.to_numpy(), held.copies.to_numpy(), 0 if same else len(a)
    order = np.argsort(ids, kind="stable")
    links, lowest = np.zeros(len(ids)), np.empty(len(ids), np.int64)  # lowest: places in ``order``
    lowest[order] = np.arange(len(ids))
    strip = max(1, CELLS // len(b))
    for start in range(0, len(a), strip):
        x, y = np.nonzero(a[start : start + strip] @ b.T >= least)
        x, y = x + start, y + shift
        if same:
            x, y = x[x != y], y[x != y]
        links += np.bincount(x, copies[y], len(ids))
        if not same:
            links += np.bincount(y, copies[x], len(ids))
        lowest = merged(lowest, lowest[x], lowest[y])
    found = links > 0
    return pd.DataFrame({"id": ids[found], "links": links[found].astype(np.int64), "low": ids[order][lowest[found]]})


def merged(parts: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``parts``, each named by its smallest member, after the parts ``x`` and ``y`` were linked pair by pair."""
    pairs = np.unique((np.minimum(x, y) * len(parts) + np.maximum(x, y))[x != y])
    x, y = pairs // len(parts), pairs % len(parts)
    name, before = np.arange(len(parts)), None
    while len(pairs) and (before is None or (name != before).any()):
        before = name.copy()
        np.minimum.at(name, x, before[y])
        np.minimum.at(name, y, before[x])
        name = name[name]
    return name[parts]


def embedding_links(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors link when their cosine, in double precision, is at least
    ``least``.  Null, empty and zero vectors and those with null or non-finite
    components link with nothing, nor do vectors of different lengths.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))
    classes = usable.groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("length", F.size("vector")), "cover_tree")
    members = usable.join(classes.select("vector", "rep", "copies"), "vector").select("id", "rep", "copies")
    found = None
    for (length,) in classes.select("length").distinct().collect():
        part = one_length(classes.where(F.col("length") == length), least)
        found = part if found is None else found.union(part)
    ids = rows.select("id")
    if found is None:
        return ids.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "cover_tree")
    degrees = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    told = members.join(degrees.withColumnRenamed("id", "rep"), "rep", "left").join(parts.withColumnRenamed("node", "rep"), "rep", "left")
    told = told.groupBy("id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.min(F.coalesce("component", "rep")).alias("part"))
    joined = ids.withColumnRenamed("id", "own").join(told, F.col("own") == F.col("id"), "left")
    part = F.coalesce("part", "own")
    return joined.select(F.col("own").alias(id_col), F.coalesce("links", F.lit(0).cast("long")).alias("n_links"), part.alias("component_id"), F.col("own").eqNullSafe(part).alias("kept"))


def one_length(classes: DataFrame, least: float) -> DataFrame:
    """Links among distinct vectors of one length: (id, links, low)."""
    spark = classes.sparkSession
    sample = [r.vector for r in classes.orderBy(F.xxhash64("rep")).limit(SAMPLE).select("vector").collect()]
    tree = CoverTree(unit(np.array(sample)))

    def placed(batches):
        for batch in batches:
            if batch.num_rows:
                held = unit(np.stack([np.asarray(v.values) for v in batch.column(1)]))
                leaf, far = tree.leaves(held)
                flat = pa.ListArray.from_arrays(pa.array(np.arange(0, held.size + 1, held.shape[1]), pa.int32()), pa.array(held.reshape(-1)))
                yield pa.record_batch([batch.column(0), flat, batch.column(2), pa.array(leaf), pa.array(far)], ["id", "vector", "copies", "leaf", "far"])

    schema = "id long, vector array<double>, copies long, leaf long, far double"
    held = stored(classes.select(F.col("rep").alias("id"), "vector", "copies").mapInArrow(placed, schema), "cover_tree")
    leaves = {r.leaf: (r.far, r["count"]) for r in held.groupBy("leaf").agg(F.max("far").alias("far"), F.count("*").alias("count")).collect()}
    reach = float(np.sqrt(2 - 2 * least))
    close = [p for p in tree.close_leaves({k: v[0] for k, v in leaves.items()}, reach) if p[0] in leaves and p[1] in leaves]
    size = block_size(sum(count for _, count in leaves.values()), len(sample[0]))
    blocks = {leaf: -(-count // size) for leaf, (_, count) in leaves.items()}
    # Each leaf is dealt into blocks; a task compares two blocks of close leaves.
    held = held.withColumn("of", F.element_at(F.create_map(*[F.lit(x) for kv in blocks.items() for x in kv]), F.col("leaf")))
    held = held.withColumn("block", F.pmod(F.xxhash64("id"), F.col("of")))
    pairs = spark.createDataFrame([(a, b, blocks[a], blocks[b]) for a, b in close], "a long, b long, a_of long, b_of long")
    pairs = pairs.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("a_of") - 1))).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("b_of") - 1)))
    pairs = pairs.where("a < b or i <= j").select(F.concat_ws("-", "a", "i", "b", "j").alias("pair"), "a", "b", "i", "j")
    left = pairs.select("pair", F.col("a").alias("leaf"), F.col("i").alias("block"), F.lit(0).alias("side"))
    right = pairs.where("a < b or i < j").select("pair", F.col("b").alias("leaf"), F.col("j").alias("block"), F.lit(1).alias("side"))
    sides = held.select("id", "vector", "copies", "leaf", "block").join(left.union(right), ["leaf", "block"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = rows[rows.side == 0], rows[rows.side == 1]
        same = rows.pair.iloc[0].split("-")[:2] == rows.pair.iloc[0].split("-")[2:]
        if not same and (one.empty or other.empty):
            return pd.DataFrame({"id": [], "links": [], "low": []}, dtype="int64")
        return linked(one, one if same else other, least, same)

    return sides.select("pair", "side", "id", "vector", "copies").groupBy("pair").applyInPandas(compare, "id long, links long, low long")


def embedding_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the embedding table, whatever the labels."""
    return embedding_links(read_table(spark, root, "embeddings"))
