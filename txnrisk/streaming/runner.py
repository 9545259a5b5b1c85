"""Helpers for starting streaming queries that update tables through `foreachBatch`."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnrisk.runtime import shuffle_partitions
from txnrisk.sources.tables import Table

# Use RocksDB so that per-transaction state does not have to fit in the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _with_settings(
    stream_df: DataFrame, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> DataFrame:
    """Return the stream in an isolated session, so that its configuration does not affect other jobs."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            isolated_session.conf.set(key, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def start_table_sink(
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
    max_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that updates `table` by calling `process_batch` with each micro-batch's new or changed rows.

    By default the query processes all available data and stops, which suits scheduled runs. With a `trigger_interval`
    such as '5 minutes', it keeps running. The checkpoint is stored in the table directory, and a restart resumes
    from it. The last micro-batch may then be replayed, so `process_batch` must be idempotent.

    State is stored in RocksDB unless the session configures another provider. In a streaming aggregation, every
    shuffle partition writes state files in each micro-batch; `max_partitions` caps the number of partitions.
    """
    return start_table_sink_with_batch_id(
        table,
        stream_df,
        lambda batch_df, _: process_batch(batch_df),
        trigger_interval,
        max_partitions,
    )


def start_table_sink_with_batch_id(
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    max_partitions: int | None = None,
) -> StreamingQuery:
    """Like `start_table_sink`, but also pass the increasing batch ID so non-idempotent writes can skip replays."""
    default_partitions = shuffle_partitions(stream_df.sparkSession)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            min(max_partitions or default_partitions, default_partitions)
        )
    }
    return (
        _with_settings(stream_df, ROCKSDB_STATE_SETTINGS, shuffle_conf)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.folder.path}/_progress")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
