"""Session construction and shared work folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every climstar session relies on.  Adaptive execution re-plans joins
# from runtime sizes (a shuffled side that turns out small becomes a broadcast
# join, skewed partitions are split) so no join below carries a blind
# broadcast hint.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Of tables that jobs write: about a fifth smaller than with Spark's default.
COMPRESSION = "zstd"


def build_session(app_name: str = "climstar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.") and "inferTimestampNTZ" not in key:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write below it, so that lost
    executors never take intermediate results with them.  Only a local-mode
    session (one machine is the whole cluster) without the setting gets a
    fresh temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store or a shared mount) before running climstar jobs")
        root = tempfile.mkdtemp(prefix="climstar-")
    sc.setCheckpointDir(root)
    return str(sc._jsc.sc().getCheckpointDir().get()).rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/climstar/{purpose}/{uuid.uuid4().hex}"


def together(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that do not need each other at the same time; their results, in order.

    A small step leaves most of the cluster idle while it is planned and
    committed, and so does the last task of a large one.  All steps are finished
    when this returns or raises the first error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        # Each thread gets its own copy of the caller's job group and tags.
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in started]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below the checkpoint root, and read back.

    For rows that several steps read, or that depend on the task layout.  The
    copy cuts the lineage, so a lost executor never repeats the costly part.
    Parquet takes a fraction of the space of a checkpoint, later steps read only
    the columns they need, and Spark knows the size, so that it can send a small
    table around without moving the large one.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
