"""Spark session settings and the shared work folder.

Jobs that store tables or cut lineage need a folder every executor can
reach. That is the cluster's ``spark.checkpoint.dir``; only when it is unset
(a local run or a test) does ``shared_folder`` fall back to a folder under
the session's warehouse directory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast choice,
# partition coalescing, skew-join splitting) and time-zone-free results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    cores: int | str = 8, shuffle_partitions: int | None = None, app: str = "starmart", conf: dict[str, str] | None = None
) -> SparkSession:
    """A local session for tests and timing runs (the UI stays off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or (cores if isinstance(cores, int) else 8)))
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder for stored tables and checkpoints."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        folder = f"{warehouse}/starmart-checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, job: str, source_root: str) -> str:
    """A stable folder for one job over one set of extracts.

    Reruns of the same job over the same files reuse it, so a rerun
    replaces its tables instead of piling up copies, and a stream resumes
    from its checkpoint. The files' names, sizes and times are part of the
    folder's name, and so is the library version: once an extract changes,
    nothing that was derived from the old one is picked up again.
    """
    from starmart import __version__
    from starmart.sources.storage import input_fingerprint

    tag = input_fingerprint(spark, [source_root.rstrip("/")])
    return f"{shared_folder(spark)}/starmart-{__version__}/{job}-{tag}"
