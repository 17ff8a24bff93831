"""Job visibility state: each job's newest status, kept current as updates arrive.

State row per job: the newest update time, the rows tied at that time counted
per contributing batch, and the payload of one newest row. Merging a batch:

* summarise the batch per job (its newest time, rows at that time, payload);
* combine with the stored state: a newer time replaces the state, an equal
  time adds the batch's tie count under its own batch id, an older time is
  ignored, so late, older updates never win;
* the payload kept on ties is the largest by value, so the result does not
  depend on batch order.

Because tie counts are stored per batch id, re-merging a batch replaces its
own entry instead of adding it twice. The state is partitioned by a hash
bucket of the job id; a merge reads and rewrites only the buckets its batch
touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import job_dir, prepare_session, work_dir
from marketlens.sources.tables import CATALOG_PREFIX, scan_table, table_path
from marketlens.streaming.common import (
    distinct_values,
    read_current,
    read_table_stream,
    replace_partitions,
    run_available,
    state_folder,
)

BUCKETS = 64
PAYLOAD = ["visibility", "feed_id", "rule_ids", "current_country"]
STATE_SCHEMA = (
    "job_id bigint, last_unixtime bigint, ties array<struct<batch:bigint,n:bigint>>, "
    "payload struct<visibility:int,feed_id:bigint,rule_ids:array<string>,current_country:string>, bucket int"
)
BATCH_SECONDS = 16 * 86_400  # one merge per 16 days of update time


def _bucket(col: str = "job_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def summarize_batch(updates: DataFrame, batch_id: int) -> DataFrame:
    """Per job of a batch: newest time, its row count under this batch id, and the
    largest payload among the newest rows. Two partial aggregations, so a job
    with very many updates is combined map-side."""
    payload = F.struct(*[F.col(c) for c in PAYLOAD])
    per_time = updates.groupBy("job_id", "unixtime").agg(
        F.count(F.lit(1)).alias("_n"), F.max(payload).alias("_payload")
    )
    newest = per_time.groupBy("job_id").agg(F.max(F.struct("unixtime", "_n", "_payload")).alias("_s"))
    return newest.select(
        "job_id",
        F.col("_s.unixtime").alias("last_unixtime"),
        F.array(F.struct(F.lit(batch_id).cast("bigint").alias("batch"), F.col("_s._n").alias("n"))).alias("ties"),
        F.col("_s._payload").alias("payload"),
        _bucket().alias("bucket"),
    )


def combine_states(rows: DataFrame) -> DataFrame:
    """Fold several state rows of the same job into one (see module docstring)."""
    per_job = rows.groupBy("job_id", "bucket").agg(
        F.max("last_unixtime").alias("_max"),
        F.collect_list(F.struct("last_unixtime", "ties", "payload")).alias("_c"),
    )
    newest = F.filter("_c", lambda c: c["last_unixtime"] == F.col("_max"))
    ties = F.array_distinct(F.flatten(F.transform(newest, lambda c: c["ties"])))
    best = F.array_max(F.transform(newest, lambda c: c["payload"]))
    return per_job.select(
        "job_id", F.col("_max").alias("last_unixtime"), ties.alias("ties"), best.alias("payload"), "bucket"
    )


def merge_batch(spark: SparkSession, state_path: str, updates: DataFrame, batch_id: int) -> None:
    """Merge one batch of updates into the state table at ``state_path``."""
    buckets = distinct_values(updates.select(_bucket().alias("bucket")), "bucket")
    if not buckets:
        return
    summary = summarize_batch(updates, batch_id)
    stored = read_current(spark, state_path, STATE_SCHEMA, "bucket", F.col("bucket").isin(buckets))
    # a batch merged again replaces its own earlier count, also when it has grown
    stored = stored.withColumn("ties", F.filter("ties", lambda t: t["batch"] != batch_id))
    merged = combine_states(stored.unionByName(summary))
    replace_partitions(merged, state_path, "bucket", buckets)


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The state as one row per job with its tie count and newest payload."""
    state = read_current(spark, state_path, STATE_SCHEMA, "bucket")
    return state.select(
        "job_id",
        "last_unixtime",
        F.aggregate("ties", F.lit(0).cast("bigint"), lambda acc, t: acc + t["n"]).alias("tied_updates"),
        *[F.col(f"payload.{c}").alias(c) for c in PAYLOAD],
    )


def upsert_in_batches(spark: SparkSession, updates: DataFrame, state_path: str, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Merge a table of updates batch by batch (one batch per ``batch_seconds`` of
    update time), newest batch first to show that order does not matter."""
    prepare_session(spark)
    work_dir(spark)
    batches = updates.select(F.floor(F.col("unixtime") / batch_seconds).cast("bigint").alias("batch"))
    for batch in sorted(distinct_values(batches, "batch"), reverse=True):
        # a range of the stored column, so that the scan skips the other batches' row groups
        start = batch * batch_seconds
        rows = updates.where((F.col("unixtime") >= start) & (F.col("unixtime") < start + batch_seconds))
        merge_batch(spark, state_path, rows, batch)
    return read_state(spark, state_path)


def stream_state(spark: SparkSession, folder: str, state_path: str, checkpoint: str,
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the state current from update files landing in ``folder``."""
    prepare_session(spark)
    work_dir(spark)
    stream = read_table_stream(spark, folder, "visibility_updates", glob, max_files_per_trigger)
    run_available(stream, lambda df, batch_id: merge_batch(spark, state_path, df, batch_id), checkpoint)
    return read_state(spark, state_path)


STATE_LAYOUT = f"3-buckets{BUCKETS}"


def run_job_visibility_state_upsert(spark: SparkSession, source: str) -> DataFrame:
    # batch ids depend on the batch length, so it is part of the state's layout
    layout = f"{STATE_LAYOUT}-batch{BATCH_SECONDS}"
    base = job_dir(spark, "job_visibility_state", source, layout)
    if not source.startswith(CATALOG_PREFIX):
        base = state_folder(spark, base, table_path(source, "visibility_updates"))
    return upsert_in_batches(spark, scan_table(prepare_session(spark), source, "visibility_updates"), f"{base}/state")


def run_job_visibility_stream(spark: SparkSession, source: str) -> DataFrame:
    base = state_folder(spark, job_dir(spark, "job_visibility_stream", source, STATE_LAYOUT), table_path(source, "visibility_updates"))
    return stream_state(spark, source, f"{base}/state", f"{base}/checkpoint")


# DuckDB SQL of the state's time and tie count per job (the payload on ties may be any newest row).
NEWEST_UPDATE_TIES_SQL = """
SELECT job_id, max(unixtime) AS last_unixtime,
       count(*) FILTER (WHERE unixtime = mx) AS tied_updates
FROM (SELECT *, max(unixtime) OVER (PARTITION BY job_id) AS mx FROM visibility_updates) GROUP BY job_id
"""
