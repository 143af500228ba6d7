"""Landing source pages into per-kind folders with an append-only lineage
log of three attribute rows per landed file.

A file is new unless the log already lists its landing target, so rerunning
a landing appends nothing (files already logged are never parsed twice).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.pages import LANDING_ROUTES, file_name, route
from .keys import assign_ids

SOURCE_PREFIX = "./DATALAKE/0_SOURCE_WEB/"
LANDING_PREFIX = "./DATALAKE/1_LANDING_ZONE/"
LOG_ATTRIBUTES = ("fichier_source", "fichier_cible", "date_ingestion")
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"


def routed_pages(pages: DataFrame, routes=LANDING_ROUTES) -> DataFrame:
    """Pages with a landing route, plus their source and target paths."""
    named = pages.withColumns({"__name": file_name("path"), "route": route("path", routes)})
    routed = named.filter(F.col("route").isNotNull())
    return routed.withColumns({
        "source_path": F.concat(F.lit(SOURCE_PREFIX), F.col("__name")),
        "target_path": F.concat(F.lit(LANDING_PREFIX), F.col("route"), F.lit("/"), F.col("__name")),
    }).drop("__name")


def logged_targets(log: DataFrame) -> DataFrame:
    return log.filter(F.col("colonne") == "fichier_cible").select(F.col("valeur").alias("target_path")).distinct()


def next_object_id(log: DataFrame) -> DataFrame:
    """One row: the id after the log's largest (1 for an empty log)."""
    return log.agg((F.coalesce(F.max("object_id"), F.lit(0)) + 1).alias("start"))


def new_landings(pages: DataFrame, log: DataFrame, routes=LANDING_ROUTES) -> DataFrame:
    """Routed pages whose target the log does not list, numbered after the
    log's largest id."""
    fresh = routed_pages(pages, routes).join(logged_targets(log), "target_path", "left_anti")
    return assign_ids(fresh, "object_id", ["target_path"], start=next_object_id(log))


def lineage_rows(landed: DataFrame, ts: str) -> DataFrame:
    """Three log rows per landed file sharing its object id."""
    arr = F.array(F.struct(F.lit("fichier_source").alias("colonne"), F.col("source_path").alias("valeur")),
                  F.struct(F.lit("fichier_cible").alias("colonne"), F.col("target_path").alias("valeur")),
                  F.struct(F.lit("date_ingestion").alias("colonne"), F.lit(ts).alias("valeur")))
    return landed.select(F.col("object_id").cast("long"), F.inline(arr)).select("object_id", "colonne", "valeur")


def format_ts(ts: dt.datetime | str | None) -> str:
    if ts is None:
        ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return ts if isinstance(ts, str) else ts.strftime(TIMESTAMP_FORMAT)


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_landed_pages(landed: DataFrame, landing_root: str) -> None:
    """Copy landed pages unchanged, partitioned by site and kind folder.
    Pages already there, from a run that stopped before its log was written,
    are not copied again."""
    parts = F.split(F.col("route"), "/")
    there = stored(landed.sparkSession, landing_root)
    if there is not None:
        landed = landed.join(there.select(F.col("path").alias("target_path")), "target_path", "left_anti")
    (landed.select(F.col("target_path").alias("path"), "html",
                   parts.getItem(0).alias("site"), parts.getItem(1).alias("kind"))
     .write.mode("append").partitionBy("site", "kind").parquet(landing_root))


def write_lineage(rows: DataFrame, log_path: str, fmt: str = "parquet") -> None:
    """Append lineage rows: Parquet, or ``;``-separated CSV with every field
    quoted and a header, as the original log file was kept."""
    writer = rows.write.mode("append")
    if fmt == "csv":
        writer.option("sep", ";").option("quoteAll", True).option("header", True).csv(log_path)
    else:
        writer.parquet(log_path)


def land_pages(pages: DataFrame, log: DataFrame, ts=None, landing_root: str | None = None,
               log_path: str | None = None, log_format: str = "parquet") -> DataFrame:
    """Land new routed pages and return the lineage rows to append.

    With ``landing_root`` the pages are copied there; with ``log_path`` the
    rows are appended to that log table.  Before writing, the small table of
    new files and their ids (no page content) is checkpointed, so the copy,
    the log and the returned rows agree even if ``log`` is the table being
    appended to.  Rows that earlier runs appended to a Parquet log at
    ``log_path`` count as logged, so a second run adds nothing.
    """
    earlier = stored(pages.sparkSession, log_path) if log_path is not None and log_format == "parquet" else None
    if earlier is not None:
        log = log.select("object_id", "colonne", "valeur").unionByName(earlier.select("object_id", "colonne", "valeur"))
    landed = new_landings(pages, log)
    if landing_root is not None or log_path is not None:
        from ..session import checkpoint_dir
        checkpoint_dir(landed.sparkSession)
        ids = landed.select("path", "source_path", "target_path", "route", "object_id").checkpoint()
        landed = ids.join(pages.select("path", "html"), "path")
        rows = lineage_rows(ids, format_ts(ts))
    else:
        rows = lineage_rows(landed, format_ts(ts))
    if landing_root is not None:
        write_landed_pages(landed, landing_root)
    if log_path is not None:
        write_lineage(rows, log_path, log_format)
    return rows
