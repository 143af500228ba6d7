"""Continuous landing: source pages arrive as files and are landed batch by
batch with Structured Streaming.

Routed pages whose target the earlier runs' log lists are dropped by a
stream-static anti-join, and a target seen in an earlier batch by the
stream's de-duplication state.  Each micro-batch then numbers its new files
after the largest id so far (a one-row-per-batch table of maxima), copies
them to the landing folder, appends three lineage rows per file and records
one result row per file.  Every output is a table partitioned by batch id and written with
dynamic partition overwrite, so a batch replayed after a failure replaces its
own output instead of adding to it; together with the stream checkpoint this
makes a stop and restart produce the same files as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.keys import assign_ids
from ..operators.landing import lineage_rows, logged_targets, next_object_id, routed_pages
from ..sources.lake import SCHEMAS

# Keeps the names of all landed files on the executors' disks, not in their memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
RESULT = "source_path string, target_path string, route string, object_id long, landed_at timestamp"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one before the first batch wrote it."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _overwrite_partition(df: DataFrame, path: str, *partitions: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def land_batch(batch: DataFrame, batch_id: int, out: str, base_start: DataFrame) -> None:
    """Land one micro-batch of new files (already de-duplicated against the
    earlier runs' log and every earlier batch by the stream itself)."""
    spark = batch.sparkSession
    # The batch sits on the stream's stateful plan: cache it so every output
    # below reads one evaluation of it.
    batch = batch.persist()
    max_path = f"{out}/batch_max_id"
    earlier = _read_or_empty(spark, max_path, "max_id long, batch_id long").filter(F.col("batch_id") < batch_id)
    start = (base_start.select(F.col("start").cast("long").alias("s"))
             .unionByName(earlier.select((F.col("max_id") + 1).alias("s")))
             .agg(F.max("s").alias("start")))
    # Ids depend only on the batch and the earlier batches' maxima, so a
    # recomputed partition gets the same ids; the cache avoids numbering the
    # batch once per output.  Only names are numbered: the copied pages need
    # no id, so their content is neither sorted nor cached again.
    landed = assign_ids(batch.select("source_path", "target_path", "route"), "object_id", ["target_path"],
                        start=start).persist()
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    ts = now.strftime("%Y-%m-%d %H:%M:%S")
    bid = F.lit(batch_id).cast("long").alias("batch_id")
    parts = F.split(F.col("route"), "/")
    pages = batch.select(F.col("target_path").alias("path"), "html", parts.getItem(0).alias("site"),
                          parts.getItem(1).alias("kind"), bid)
    _overwrite_partition(pages, f"{out}/landing", "batch_id", "site", "kind")
    _overwrite_partition(lineage_rows(landed, ts).select("*", bid), f"{out}/landing_log", "batch_id")
    result = landed.select("source_path", "target_path", "route", F.col("object_id").cast("long"),
                           F.lit(now).cast("timestamp").alias("landed_at"), bid)
    _overwrite_partition(result, f"{out}/landed", "batch_id")
    top = landed.agg(F.max("object_id").alias("max_id")).filter(F.col("max_id").isNotNull())
    _overwrite_partition(top.select("max_id", bid), max_path, "batch_id")
    landed.unpersist()
    batch.unpersist()


def start_landing_stream(spark: SparkSession, source_dir: str, base_log: DataFrame, out: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the landing stream over the page files arriving in
    ``source_dir`` (Parquet with the ``web_pages`` schema).

    Files are taken oldest first; ``maxFileAge`` is unbounded so a late file
    (older than files already processed) is still landed.  Targets listed by
    the earlier runs' log are removed with a stream-static anti-join, and
    repeats across batches by the stream's own de-duplication state, kept in
    the checkpoint.
    """
    reader = (spark.readStream.schema(SCHEMAS["web_pages"]).option("maxFileAge", "3650000d")
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    pages = routed_pages(reader.parquet(source_dir))
    fresh = (pages.join(logged_targets(base_log), "target_path", "left_anti")
             .dropDuplicates(["target_path"]))
    base_start = next_object_id(base_log)
    writer = (fresh.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: land_batch(df, bid, out, base_start)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    # A query keeps the settings that it was started with.
    before = spark.conf.get(STATE_STORE[0], None)
    spark.conf.set(*STATE_STORE)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE[0])
        else:
            spark.conf.set(STATE_STORE[0], before)


def landed_files(spark: SparkSession, out: str) -> DataFrame:
    """The stream's result so far: one row per landed file."""
    return _read_or_empty(spark, f"{out}/landed", RESULT)
