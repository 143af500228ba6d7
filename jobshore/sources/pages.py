"""Page tables: scanning a source folder by glob, classifying pages by file
name, and loading the pages a lineage log lists as landed."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import qualified, ship_package
from .files import contents as _contents
from .files import listed as _listed

# Landing routes: glob on the file name -> landing sub-folder, first match wins.
LANDING_ROUTES = (("*INFO-EMP*.html", "LINKEDIN/EMP"),
                  ("*INFO-SOC*.html", "GLASSDOOR/SOC"),
                  ("*AVIS-SOC*.html", "GLASSDOOR/AVI"))
# Page kinds: glob on the file name -> kind, first match wins (stricter than routes).
PAGE_KINDS = (("*INFO-SOC-GLASSDOOR*.html", "GLASSDOOR_SOC"),
              ("*AVIS-SOC-GLASSDOOR*.html", "GLASSDOOR_AVIS"),
              ("*INFO-EMP-LINKEDIN*.html", "LINKEDIN_EMP"))
KIND_GLOBS = {kind: glob for glob, kind in PAGE_KINDS}


def glob_to_regex(glob: str) -> str:
    """Anchored Java regex for a file-name glob: ``*`` any run, ``?`` one
    character, ``[...]`` one of a set (``[!...]`` negated).  Case-sensitive."""
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = glob.find("]", i + 2 if i + 1 < len(glob) and glob[i + 1] in "!^" else i + 1)
            if j == -1:
                out.append(re.escape(ch))
            else:
                body = glob[i + 1:j]
                neg = body[:1] in ("!", "^")
                body = body[1:] if neg else body
                body = body.replace("\\", "\\\\").replace("[", "\\[").replace("&&", "\\&\\&")
                out.append("[" + ("^" if neg else "") + body + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)^" + "".join(out) + "$"


def file_name(path="path") -> Column:
    """The part of a path after its last ``/``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def name_matches(glob: str, path="path") -> Column:
    return file_name(path).rlike(glob_to_regex(glob))


def scan_pages_by_glob(pages: DataFrame, glob: str) -> DataFrame:
    """``(path, html)`` of the pages whose file name matches ``glob``."""
    return pages.filter(name_matches(glob)).select("path", "html")


def list_files(spark: SparkSession, folders: Sequence[str], glob: str = "*") -> DataFrame:
    """(path, size) of the files directly inside each folder whose name matches.

    Folders are listed by tasks, one each, so millions of names never meet on
    the driver.  Empty files, which Spark's file scans leave out, are there too.
    """
    ship_package(spark)
    table = spark.createDataFrame([(qualified(spark, f),) for f in folders], "folder string")
    found = table.repartition(max(1, len(folders)), "folder").mapInArrow(_listed, "path string, size long")
    return found.filter(name_matches(glob))


def scan_raw_pages(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """``(path, html)`` of the files directly inside ``folder`` whose name
    matches ``glob``, content decoded as UTF-8 and otherwise unchanged;
    empty files give ''.  Files are spread over all tasks by their path."""
    files = list_files(spark, [folder], glob)
    return files.select("path").repartition("path").mapInArrow(_contents, "path string, html string")


def classify(path="path", kinds=PAGE_KINDS) -> Column:
    expr = None
    for glob, kind in kinds:
        cond = name_matches(glob, path)
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr


def classify_pages(pages: DataFrame, kinds=PAGE_KINDS) -> DataFrame:
    """``(path, kind)``: the page kind from its file name, null when none."""
    return pages.select("path", classify("path", kinds).alias("kind"))


def route(path="path", routes=LANDING_ROUTES) -> Column:
    expr = None
    for glob, target in routes:
        cond = name_matches(glob, path)
        expr = F.when(cond, target) if expr is None else expr.when(cond, target)
    return expr


def listed_targets(log: DataFrame) -> DataFrame:
    """Distinct file names the log lists under ``fichier_cible``."""
    return (log.filter(F.col("colonne") == "fichier_cible")
            .select(file_name("valeur").alias("__name")).distinct())


def manifest_pages(pages: DataFrame, log: DataFrame) -> DataFrame:
    """The pages whose file name the log lists as a landed target, each
    once however often it is listed."""
    named = pages.withColumn("__name", file_name("path"))
    return named.join(listed_targets(log), "__name", "left_semi").drop("__name")
