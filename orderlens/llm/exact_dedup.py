"""Exact deduplication as a stateful stream: one keyed entry per distinct text, kept without expiry.

Each document is reduced to a digest of its normalised text, its id, and a
locator of its content.  The digests run through a stream whose state lives in
an embedded on-disk store: per digest the number of rows seen, the largest id
and where its content lies.  New files continue from the stored state.  A hit
is believed only after the full texts have been compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import documents, stored
from orderlens.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# State on disk; a partition's store is closed after each batch, so idle ones hold no space.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised(text) -> F.Column:
    """Text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def sha256(text) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def keyed_state(digests: DataFrame) -> DataFrame:
    """Running state of a stream of (digest, id, locator): count and latest keeper per digest."""
    keeper = F.max(F.struct("id", "locator")).alias("keeper")
    return digests.groupBy("digest").agg(F.count("*").alias("group_size"), keeper)


def run_stream(digests: DataFrame, folder: str) -> DataFrame:
    """Feed every available row of the stream ``digests`` through the keyed state.

    ``folder`` holds the stream's progress, its state and the changes of each
    batch; calling again with the same folder continues after the last batch.
    Returns the current state: (digest, group_size, keeper).  Counts and keeper
    ids only grow, so the largest written values are the current ones even if a
    batch was written twice.
    """
    spark = digests.sparkSession
    changes = f"{folder}/changes"

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (
            keyed_state(digests).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    schema = "digest string, group_size long, keeper struct<id: long, locator: string>"
    found = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(changes)
    return found.groupBy("digest").agg(F.max("group_size").alias("group_size"), F.max("keeper").alias("keeper"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  Of equal texts the row with the largest id is kept.  Rows that
    repeat an id are counted one by one and share their verdict; a null id is
    smaller than any other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "exact_dedup")
    locator = F.concat_ws("#", F.lit("id"), F.col(id_col).cast("string"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), normalised(F.col(text_col)).alias("text"))
    docs_digests = docs.select(
        F.col(id_col).cast("long").alias("id"), digest(normalised(F.col(text_col))).alias("digest"), locator.alias("locator")
    )
    docs_digests.write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    state = run_stream(spark.readStream.schema(digests.schema).parquet(f"{folder}/digests"), folder)

    hits = stored(
        digests.join(state.where("group_size > 1"), "digest").select("id", "digest", "group_size", F.col("keeper.id").alias("keep_id")),
        "exact_dedup",
    )
    # Full texts of all rows in a group, compared with the text of the row that stays.
    # Merged at every size: broadcasting the ids would only help while they are few.
    texts = rows.join(hits.select("id").distinct().hint("merge"), rows.id.eqNullSafe(hits.id), "left_semi")
    texts = texts.select("id", "text", digest(F.col("text")).alias("digest"))
    keepers = hits.select("digest", "keep_id").distinct()
    kept_text = texts.join(keepers, ["digest"]).where(F.col("id").eqNullSafe(F.col("keep_id")))
    kept_text = kept_text.groupBy("digest").agg(F.max("text").alias("kept_text"))
    compared = texts.join(kept_text, "digest")
    odd = compared.where("text <> kept_text").select("digest").distinct()
    # Texts that share a digest but differ are grouped by their full content instead.
    odd_texts = stored(texts.join(odd, "digest", "left_semi"), "exact_dedup")
    regrouped = odd_texts.groupBy("digest", "text").agg(F.count("*").alias("size"), F.max("id").alias("keep"))
    fixed = odd_texts.join(regrouped, ["digest", "text"]).select("digest", "id", "size", "keep").distinct()

    told = digests.join(state, "digest", "left").join(
        fixed.select(F.col("digest").alias("odd_digest"), F.col("id").alias("odd_id"), "size", "keep"),
        (F.col("digest") == F.col("odd_digest")) & F.col("id").eqNullSafe(F.col("odd_id")),
        "left",
    )
    keep_id = F.when(F.col("size").isNotNull(), F.col("keep")).otherwise(F.col("keeper.id"))
    return told.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document of the corpus, the copy that stays and the size of its group."""
    return exact_duplicates(documents(spark, root))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger id repeats; all columns stay.

    Rows that repeat both an id and a text collapse to one.
    """
    verdicts = exact_duplicates(docs, id_col, text_col).where("kept")
    kept = verdicts.groupBy(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_digest")).agg(F.count("*").alias("_rows"))
    marked = docs.withColumn("_own_digest", sha256(normalised(F.col(text_col))))
    same = (F.col("_own_digest") == F.col("_digest")) & F.col(id_col).cast("long").eqNullSafe(F.col("_id"))
    left = marked.join(kept, same)
    again = left.where("_rows > 1").dropDuplicates(["_id", "_digest"])
    return left.where("_rows = 1").union(again).select(*docs.columns)
