"""Stream signed deltas of the fraud and non-fraud row counts per batch and score.

The streaming state holds each transaction's scores, loaded once, and its findings, each tagged with the timestamp of
the micro-batch that ingested it. When a transaction changes, both its previous and current contributions can therefore
be derived from state alone. An initial label adds the transaction's predictions to that label's counts, and a revised
label moves them to the other label.
"""

import hashlib
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    col,
    collect_list,
    concat,
    current_timestamp,
    inline,
    struct,
    transform,
    xxhash64,
)

from txnrisk.columns import LABEL, SCORE
from txnrisk.operators.revisions import LABEL_ORDER, filter_conclusive_labels
from txnrisk.runtime import materialize
from txnrisk.sources.files import Folder, escape_glob

KEY = "transaction_id"
FEED_SCHEMA = f"{KEY} bigint, batch string, {SCORE} double, copies bigint"
COUNT_SCHEMA = f"batch string, {SCORE} double, {LABEL} bigint, copies bigint"
FEED_METADATA_FILE = "_fed.json"
MAX_PENDING_FINDINGS = 500_000


def netted(rows: DataFrame) -> DataFrame:
    """Sum the signed `copies` grouped by all other columns, and drop groups that sum to zero."""
    return (
        rows.groupBy(*rows.drop("copies").columns)
        .agg(F.sum("copies").alias("copies"))
        .where("copies != 0")
    )


class ScoreChangeFeed:
    """A Parquet change feed that exposes stored predictions as a stream. Its signed rows net to the current scores."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def catch_up(self, predictions: DataFrame) -> str | None:
        """Append prediction changes to the feed and return the lexicographically smallest batch name.

        The predictions are not read if their query plan and input files are unchanged since the last call. Deltas are
        computed against the feed's current contents, so the next call recovers from an interrupted one.
        """
        fingerprint = _fingerprint(predictions)
        metadata = (
            self._folder.read_note(FEED_METADATA_FILE)
            if self._folder.has(FEED_METADATA_FILE)
            else {}
        )
        if fingerprint is None or fingerprint != metadata.get("source"):
            self._folder.write_note(FEED_METADATA_FILE, {})
            scores_df = predictions.where(col(SCORE).isNotNull()).selectExpr(
                KEY, "batch", SCORE, "1L AS copies"
            )
            feed_df = self._spark.read.schema(FEED_SCHEMA).parquet(self._folder.path)
            deltas_df = materialize(
                netted(scores_df.union(feed_df.withColumn("copies", -col("copies"))))
            )
            deltas_df.write.mode("append").parquet(self._folder.path)
            metadata = {
                "source": fingerprint,
                "first_batch": predictions.agg(F.min("batch")).first()[0],
            }
            self._folder.write_note(FEED_METADATA_FILE, metadata)
        return metadata["first_batch"]

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each row of the feed once."""
        return self._spark.readStream.schema(FEED_SCHEMA).parquet(self._folder.path)


def _fingerprint(predictions: DataFrame) -> str | None:
    """Hash the query plan and its input files' paths, sizes and modification times. Return None if it has no files."""
    if not (paths := predictions.inputFiles()):
        return None
    files_df = predictions.sparkSession.read.format("binaryFile").load(
        [escape_glob(unquote(path)) for path in paths]
    )
    files_hash = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    query_plan = predictions._jdf.queryExecution().analyzed().canonicalized().toString()
    return hashlib.sha256(f"{files_hash} {query_plan}".encode()).hexdigest()


def _drop_superseded_findings(findings: DataFrame) -> DataFrame:
    """Drop findings superseded within a partition, to limit state growth for frequently revised transactions."""
    sort_keys = [(name, "descending") for name in (KEY, *LABEL_ORDER)]
    max_buffered_rows = MAX_PENDING_FINDINGS

    def get_latest_per_key(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        sorted_batch = pa.concat_batches(batches).sort_by(sort_keys)
        return sorted_batch.take(
            np.unique(sorted_batch[sort_keys[0][0]].to_numpy(), return_index=True)[1]
        )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > max_buffered_rows:
                yield get_latest_per_key(buffer)
                buffer = []
        if buffer:
            yield get_latest_per_key(buffer)

    return findings.mapInArrow(deduplicate_partition, findings.schema)


def compute_count_deltas(scores: DataFrame, findings: DataFrame) -> DataFrame:
    """Compute each micro-batch's count deltas from a `ScoreChangeFeed` stream and a findings stream.

    The output rows follow `COUNT_SCHEMA` and have not yet been aggregated with `netted`.
    """
    # In a streaming query this is the micro-batch timestamp, which stays the same when the micro-batch is replayed.
    read_at = current_timestamp().alias("read_at")
    labels_df = _drop_superseded_findings(
        filter_conclusive_labels(findings).select(KEY, *LABEL_ORDER, LABEL)
    )
    state_df = (
        scores.select(KEY, struct("batch", SCORE, "copies", read_at).alias("score"))
        .unionByName(
            labels_df.select(
                KEY, struct(*LABEL_ORDER, LABEL, read_at).alias("finding")
            ),
            True,
        )
        .groupBy(KEY)
        .agg(
            collect_list("score").alias("scores"),
            collect_list("finding").alias("findings"),
        )
    )

    def filter_prior_entries(column_name: str) -> Column:
        return F.filter(column_name, lambda entry: entry.read_at != current_timestamp())

    def build_deltas(
        score_entries: Column, finding_entries: Column, sign: int
    ) -> Column:
        label = array_max(finding_entries)[LABEL].alias(LABEL)
        return transform(
            score_entries,
            lambda row: struct(
                row.batch, row[SCORE], label, (sign * row.copies).alias("copies")
            ),
        )

    additions = build_deltas(col("scores"), col("findings"), 1)
    retractions = build_deltas(
        filter_prior_entries("scores"), filter_prior_entries("findings"), -1
    )
    deltas_df = state_df.select(inline(concat(additions, retractions))).toDF(
        "batch", SCORE, LABEL, "copies"
    )
    return deltas_df.where(col(LABEL).isNotNull())
