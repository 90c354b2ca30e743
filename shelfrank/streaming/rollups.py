"""Keep log rollups current while new log files arrive.

A file stream with the log's declared schema feeds a stateful aggregation
(running sums per key in Spark's checkpointed state store) in update mode.
Every micro-batch hands the keys whose sums changed to ``foreachBatch``,
which writes them, with their rates, under ``<table>/batch=<id>``. Writing is
idempotent per batch id, so a batch replayed after a failure overwrites its
own output; the checkpoint records which files were consumed, so a restart
neither loses nor double-counts files. Reading the table keeps, for each key,
the row of its latest batch: rows are replaced by key.

For large key spaces, configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) before starting the query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.columns import flag, smoothed_ratio
from shelfrank.operators.rollups import CONTENT_CTR, USER_CONTENT_FUNNEL, SignalSpec, build_signal
from shelfrank.session import new_work_path, ship_package
from shelfrank.sources import SOURCES

BATCH_COLUMN = "batch"


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a glob."""
    if os.path.isdir(path) or "*" in path or "[" in path:
        return path
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")


def start_rollup_stream(
    spark: SparkSession,
    spec: SignalSpec,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming rollup of ``spec`` over files at ``source``."""
    ship_package(spark)
    reader = spark.readStream.schema(SOURCES[spec.source].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(stream_path(source))
    sums = log.groupBy(*spec.keys).agg(
        *[F.coalesce(F.sum(src), F.lit(0)).cast("bigint").alias(out) for out, src in spec.sums.items()]
    )
    keys, sum_cols = list(spec.keys), list(spec.sums)
    rates = [smoothed_ratio(n, d).alias(r) for r, (n, d) in spec.rates.items()]
    flags = [flag(F.col(base) > 0).alias(f) for f, base in spec.flags.items()]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(*keys, *sum_cols, *rates, *flags)
        out.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")

    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rollup_table(spark: SparkSession, spec: SignalSpec, table: str) -> DataFrame:
    """The current rollup: for each key, the values written by its latest batch."""
    values = spec.columns
    try:
        versions = spark.read.parquet(table)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], _empty_schema(spark, spec))
    latest = versions.groupBy(*spec.keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return latest.select(*spec.keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _empty_schema(spark: SparkSession, spec: SignalSpec):
    empty = spark.createDataFrame([], SOURCES[spec.source].schema)
    return build_signal(spec, empty).schema


def run_rollup_stream(
    spark: SparkSession,
    spec: SignalSpec,
    source: str,
    table: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Process every file available at ``source`` and return the current rollup."""
    base = new_work_path(spark, f"stream-{spec.name}") if table is None or checkpoint is None else None
    table = table or f"{base}/table"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = start_rollup_stream(spark, spec, source, table, checkpoint)
    query.awaitTermination()
    return read_rollup_table(spark, spec, table)


def streaming_content_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Per-product search click-through rates, kept current as the search log streams in."""
    return run_rollup_stream(spark, CONTENT_CTR, f"{root.rstrip('/')}/content_search_log.parquet")


def streaming_user_content_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, product) funnel sums and ratios, kept current as the sitewide log streams in."""
    return run_rollup_stream(
        spark, USER_CONTENT_FUNNEL, f"{root.rstrip('/')}/user_content_sitewide_log.parquet"
    )
