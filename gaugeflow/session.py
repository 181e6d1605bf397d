"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for epoch-second arithmetic, adaptive
# execution for runtime re-planning (partition coalescing, skew splitting and
# broadcast conversion measured on real sizes), and Arrow for pandas exchange.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "gaugeflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's default settings.

    ``master`` is left to ``spark-submit`` when None. Extra ``conf`` entries
    override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let each task of this session that lists files take many folders, for landing folders with thousands of them.

    Spark starts a task for each of up to 10,000 folders, which takes far longer
    than listing them. A smaller number that the session already has stays.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS_CONF, "10000")) > tasks:
        spark.conf.set(LISTING_TASKS_CONF, str(tasks))


OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
# What opening a landed file costs, as bytes that could be read meanwhile.
OPEN_COST = 256 * 1024


def read_many_files_per_task(spark: SparkSession) -> None:
    """Let each task of this session that reads small files take hundreds of them.

    By default a task gets at most 32 files, however small they are, so starting
    tasks and writing a file for each takes longer than reading. A cost that the
    session already has stays.
    """
    if spark.conf.get(OPEN_COST_CONF, None) is None:
        spark.conf.set(OPEN_COST_CONF, str(OPEN_COST))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write lineage cuts and stream state there, so it must be a folder
    every executor can reach. It is read from the session and never invented.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return directory.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and cut its lineage.

    Writes it to the shared checkpoint folder (``spark.checkpoint.dir``) so
    later passes over it (a count, quantiles, a join) do not recompute the
    large input it came from, and a lost executor does not either. Without a
    checkpoint folder the table is returned as it is.
    """
    spark = df.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write a large derived table as Parquet under the shared checkpoint folder and read it back.

    For tables that several passes read: each pass then reads only the columns
    it needs, and neither it nor a lost executor computes the table again.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
