"""Streaming ingest of impressions into a date-partitioned table without exact repeats.

A micro-batch is first deduplicated on all columns (NULL equal to NULL), then
anti-joined with the rows already stored for the dates it touches (by row hash
first, column by column only where a hash matches), so a copy arriving days
after the first is dropped too; the stored table itself is the index of seen
rows, and no unbounded streaming state is kept. Rows are stored
under ``date=<d>/batch_id=<n>``: a replayed batch recomputes the same new rows
(it excludes only its own earlier output when matching) and overwrites its own
partitions, so a restart never duplicates or loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import job_dir, prepare_session, work_dir
from marketlens.sources.tables import SCHEMAS, table_path
from marketlens.streaming.common import (
    distinct_values,
    overwrite_partitions,
    read_partitions,
    read_table_stream,
    run_available,
    state_folder,
)

COLUMNS = [f.name for f in SCHEMAS["impressions"].fields]
STORED_COLUMNS = [c for c in COLUMNS if c != "date"]
STORED_SCHEMA = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["impressions"].fields if f.name != "date"
) + ", _row_hash bigint, date date, batch_id bigint"


def _row_hash():
    return F.xxhash64(*[F.col(c) for c in COLUMNS])


def new_rows(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, dates: list) -> DataFrame:
    """Distinct rows of the batch that no other batch has stored yet.

    Stored rows are first matched on (date, row hash) alone, which reads two
    columns of the touched date partitions: rows whose hash is not stored are
    new. Only rows whose hash is already stored are compared column by column
    (NULL equal to NULL) with the stored rows of those hashes, so the result is
    exact even under a hash collision, and the full-width read is skipped by
    AQE when no hash matches.
    """
    fresh = batch.dropDuplicates(COLUMNS).withColumn("_row_hash", _row_hash())
    stored = read_partitions(
        spark, table, STORED_SCHEMA, F.col("date").isin(dates) & (F.col("batch_id") != batch_id)
    )
    hashes = stored.select("date", "_row_hash").distinct()
    unseen = fresh.join(hashes, ["date", "_row_hash"], "left_anti")
    candidates = fresh.join(hashes, ["date", "_row_hash"], "left_semi")
    same = (candidates["_row_hash"] == stored["_row_hash"]) & (candidates["date"] == stored["date"])
    for c in COLUMNS:
        same = same & candidates[c].eqNullSafe(stored[c])
    collided = candidates.join(stored, same, "left_anti")
    return unseen.unionByName(collided).withColumn("batch_id", F.lit(batch_id).cast("bigint"))


ROWS_PER_FILE = 5_000_000  # target rows per stored file


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    """Store the batch's new rows under its own ``batch_id`` partitions.

    The rows read for matching belong to other batch ids and the rows written
    to this one, so the overwrite never replaces files the job reads and no
    checkpoint is needed.
    """
    n_rows, n_dates = batch.agg(F.count(F.lit(1)), F.count_distinct("date")).first()
    if not n_rows:
        return
    dates = distinct_values(batch, "date")
    rows = new_rows(spark, batch, batch_id, table, dates).select(*STORED_COLUMNS, "_row_hash", "date", "batch_id")
    # each task writes whole (date, hash bucket) groups: about ROWS_PER_FILE rows
    # per file at most, and a large day is still spread over several tasks
    files_per_date = max(1, -(-n_rows // (max(n_dates, 1) * ROWS_PER_FILE)))
    rows = rows.repartition("date", F.pmod(F.col("_row_hash"), F.lit(files_per_date)))
    overwrite_partitions(rows, table, ["date", "batch_id"])


def rows_per_date_device(spark: SparkSession, table: str) -> DataFrame:
    stored = spark.read.schema(STORED_SCHEMA).parquet(table)
    return stored.groupBy("date", "device").agg(F.count(F.lit(1)).alias("rows"))


def stream_dedup(spark: SparkSession, folder: str, base: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    prepare_session(spark)
    work_dir(spark)
    table = f"{base}/impressions"
    stream = read_table_stream(spark, folder, "impressions", glob, max_files_per_trigger)
    run_available(stream, lambda df, bid: process_batch(spark, df, bid, table), f"{base}/checkpoint")
    return rows_per_date_device(spark, table)


def run_impression_ingest_dedup(spark: SparkSession, source: str) -> DataFrame:
    base = job_dir(spark, "impression_ingest_dedup", source, "3")
    return stream_dedup(spark, source, state_folder(spark, base, table_path(source, "impressions")))


# DuckDB SQL of the returned counts: distinct rows per date and device.
DISTINCT_IMPRESSIONS_SQL = "SELECT date, device, count(*) AS rows FROM (SELECT DISTINCT * FROM impressions) GROUP BY ALL"
