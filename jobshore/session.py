"""Session helpers: a tuned session for local runs and shared-folder lookups."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion from real sizes) and
# Arrow batches for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages are large rows: smaller Arrow batches keep the parser's Python memory low.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "jobshore", extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (mainly for local use)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context).  Jobs that cut lineage need it; there is no machine-local
    fallback because a local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for a job's written tables."""
    import uuid
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme of the file system where Spark looks for it,
    so that tasks that write files themselves put them there too."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``jobshore`` importable by Python workers.

    The package's modules are zipped once per process and added with
    ``addPyFile``, which distributes the archive to every executor (as
    ``--py-files`` would).  Called before any job that runs Python on
    executors: HTML extraction, accent folding and pair scoring.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    try:
        sc = spark.sparkContext
    except Exception:
        return
    global _SHIPPED
    key = id(sc)
    if key in _SHIPPED:
        return
    import os
    import tempfile
    import zipfile

    import jobshore
    pkg_dir = os.path.dirname(os.path.abspath(jobshore.__file__))
    fd, archive = tempfile.mkstemp(prefix="jobshore-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


_SHIPPED: set[int] = set()
