"""Spark session setup, checkpointing, and size-checked collect and broadcast helpers."""

import atexit
import gc
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_SMALL_ROWS = 50_000
# Narrow rows that hold little more than a key allow a higher broadcast limit.
KEY_ROWS = 500_000
# A task can sort or group this many transactions in a few hundred megabytes.
MAX_ROWS_PER_TASK = 1_000_000
MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Configure resources through `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("txnrisk").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Recording the call site of every Column operation makes plans several times slower to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Jobs often repeat the same steps. These two settings let generated code be compiled once and cached.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that `spark.checkpoint.dir` names, and make sure that checkpoints can go there.

    Only a local session may leave it unset, and then gets a temporary folder that lasts until Python exits. On
    a cluster, a machine's own disk is lost with its executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="txnrisk-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/txnrisk-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_stats(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint `rows` and return it with a Row of `n_rows` and any named aggregates observed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(observation, count("*").alias("n_rows"), *aggregates)
    )
    return checkpointed_df, Row(**observation.get)


def staged(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` as Parquet, for wide tables whose readers benefit from column or partition pruning."""
    path = scratch_path(rows.sparkSession, "stage")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_intermediates(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark removes the shuffle files and checkpoints of unreferenced DataFrames.

    Spark detects them only during garbage collection, which a mostly idle driver may not run for half an hour.
    """
    gc.collect()
    spark._jvm.System.gc()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count needed for at most `MAX_ROWS_PER_TASK` rows per task, or None if one task is enough.

    The count is rounded up to a multiple of the default parallelism.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        math.ceil(n_rows / (MAX_ROWS_PER_TASK * cores)) * cores
        if n_rows > MAX_ROWS_PER_TASK
        else None
    )


def collect_small(rows: DataFrame, limit: int = MAX_SMALL_ROWS) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError rather than truncating if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"Expected at most {limit:,} rows of {rows.columns}, but there are more"
        )
    return collected


def prepare_join_side(
    rows: DataFrame, n_rows: int, limit: int = MAX_SMALL_ROWS
) -> DataFrame:
    """Mark `rows` for a broadcast join if `n_rows` is at most `limit`.

    Larger inputs get a sort-merge join hint, so adaptive query execution can split skewed partitions.
    """
    return broadcast(rows) if n_rows <= limit else rows.hint("merge")


def broadcast_if_small(rows: DataFrame, limit: int = MAX_SMALL_ROWS) -> DataFrame:
    """Checkpoint and count a lookup DataFrame, then choose its join hint with `prepare_join_side`."""
    checkpointed_df, stats = materialize_with_stats(rows)
    return prepare_join_side(checkpointed_df, stats.n_rows, limit)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker to read."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that short stages don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
