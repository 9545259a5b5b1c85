"""DataFrame helpers shared by the corpus operators: content hashes, size-aware lookup joins and batched UDFs."""

import gc
from collections.abc import Callable, Iterator, Mapping
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from txnrisk.operators.bloom import bloom_filter_join
from txnrisk.runtime import materialize_with_stats

T = TypeVar("T")

BROADCAST_BYTES_CONF = "spark.txnrisk.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 24 << 20
NARROW_ROW_BYTES = 64
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def content_hash(text: Column) -> Column:
    """Return a 16-byte hash of the text. Null hashes to the same value as the empty string."""
    return unhex(substring(sha2(coalesce(text, lit("")), 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def _materialize_and_measure(
    df: DataFrame, extra_bytes: Column | None
) -> tuple[DataFrame, int, bool]:
    """Return the materialized DataFrame, its row count, and whether it is small enough to broadcast."""
    row_bytes = lit(NARROW_ROW_BYTES) + (
        0 if extra_bytes is None else coalesce(extra_bytes, lit(0))
    )
    materialized_df, stats = materialize_with_stats(
        df, F.sum(row_bytes).alias("n_bytes")
    )
    return (
        materialized_df,
        stats.n_rows,
        (stats.n_bytes or 0) <= get_broadcast_threshold(df.sparkSession),
    )


def broadcast_if_small(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Materialize one side of a join, and broadcast it if its measured size is within the threshold.

    `extra_bytes` is the size of a row's variable-length data. Above `spark.txnrisk.broadcastBytes`, a sort-merge join
    is used instead, where adaptive query execution handles skewed keys.
    """
    materialized_df, _, is_small = _materialize_and_measure(df, extra_bytes)
    return broadcast(materialized_df) if is_small else materialized_df.hint("merge")


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    extra_bytes: Column | None = None,
    *,
    sparse: bool = False,
) -> DataFrame:
    """Left join `df` to `lookup_df` on `join_key`, and add the columns that `derive_columns` builds from the match.

    `lookup_df` must be unique on its `key` column. `derive_columns` receives the remaining columns as one struct, which
    is null for unmatched rows. Derived columns overwrite those of the same name; all others pass through.

    Set `sparse` when the rows of `df` are wide, mostly unmatched, and safe to read twice. If the lookup table is too
    large to broadcast, a Bloom filter on its keys then keeps unmatched rows out of the shuffle.
    """
    key_col = unique_column_name(df, "lookup_key")
    match_col = unique_column_name(df, "lookup_match")
    values = F.struct(*(name for name in lookup_df.columns if name != "key"))
    materialized_df, n_keys, is_small = _materialize_and_measure(lookup_df, extra_bytes)
    left_df = df.withColumn(key_col, join_key)
    right_df = materialized_df.select(
        col("key").alias(key_col), values.alias(match_col)
    )
    if sparse and not is_small:
        joined_df = bloom_filter_join(
            left_df,
            right_df,
            n_keys,
            [key_col],
            "left",
            get_broadcast_threshold(df.sparkSession),
        )
    else:
        joined_df = left_df.join(
            broadcast(right_df) if is_small else right_df.hint("merge"), key_col, "left"
        )
    return joined_df.withColumns(dict(derive_columns(col(match_col)))).drop(
        key_col, match_col
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, overwriting those of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches for Python workers, unless the session already sets a batch size.

    The JVM and the workers each copy a batch several times off-heap, and retain much of that memory afterwards.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers outlive their tasks, and idle ones count toward executor memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def call_and_release_memory(func: Callable[..., T], *groups: pa.Table) -> T:
    """Call a grouped-map function on `groups`, then call `release_memory`."""
    result = func(*groups)
    release_memory()
    return result


def broadcast_task_function(
    spark: SparkSession, func: Callable[[Iterator], Iterator]
) -> Callable[[Iterator], Iterator]:
    """Broadcast a function that processes a task's batches, along with any bounded-size model it references.

    Each task deserializes its own copy and frees it on completion, so it holds no executor memory in later stages.
    """
    configure_arrow_batch_size(spark)
    pickled = cloudpickle.dumps(func)
    broadcast_func = spark.sparkContext.broadcast(
        pa.compress(pickled, "zstd", asbytes=True)
    )
    pickled_size = len(pickled)

    def run_task(batches: Iterator) -> Iterator:
        yield from cloudpickle.loads(
            pa.decompress(broadcast_func.value, pickled_size, "zstd", asbytes=True)
        )(batches)
        gc.collect()
        release_memory()

    return run_task


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF, distributed to tasks with `broadcast_task_function`."""
    run_task = broadcast_task_function(
        spark, lambda batches: (func(*columns) for columns in batches)
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run_task(
            columns if isinstance(columns, tuple) else (columns,) for columns in batches
        )

    return arrow_udf(apply, return_type)


def make_row_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Like `make_batch_udf`, for a function of Python values. Invalid UTF-8 in strings is replaced with U+FFFD."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_batch_udf(
        spark,
        lambda *columns: pa.array(map(func, *map(_values, columns)), arrow_type),
        return_type,
    )


def _values(column: pa.Array) -> Iterator[Any]:
    if not pa.types.is_string(column.type):
        return (value.as_py() for value in column)
    return (
        value.as_py().decode(errors="replace") if value.is_valid else None
        for value in column.cast(pa.binary())
    )
