"""Incremental weekly revenue per job, kept current as daily revenue rows arrive.

A micro-batch is reduced to partial sums per (week, occupation, country,
job_hash) and folded into a ledger partitioned by week: each touched week is
rewritten as the sums of its stored rows and the batch's, and records the last
batch merged into it, so a replayed batch is not counted twice and a week's
ledger stays bounded by its distinct jobs. The report table, partitioned by
week, is then recomputed from the ledger for the touched weeks only: keeping
job hashes in the ledger is what lets distinct job counts be recomputed
exactly when a week receives more rows. Other weeks are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import ratio_rounded
from marketlens.plans.revenue import revenue_by_occupation
from marketlens.session import job_dir, prepare_session, work_dir
from marketlens.sources.tables import table_path
from marketlens.streaming.common import (
    among,
    merge_into_partitions,
    read_current,
    read_table_stream,
    replace_partitions,
    run_available,
    state_folder,
)

LEDGER_SCHEMA = (
    "occupation string, country string, job_hash string, revenue_cents bigint, last_batch bigint, week date"
)
REPORT_SCHEMA = (
    "occupation string, country string, revenue_cents bigint, job_count bigint, revenue_per_job double, week date"
)


def batch_partials(batch: DataFrame) -> DataFrame:
    return (
        revenue_by_occupation(batch)
        .groupBy("week", "occupation", "country", "job_hash")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
    )


def weeks_from_ledger(ledger: DataFrame) -> DataFrame:
    grouped = ledger.groupBy("week", "occupation", "country").agg(
        F.sum("revenue_cents").alias("revenue_cents"), F.count_distinct("job_hash").alias("job_count")
    )
    return grouped.withColumn(
        "revenue_per_job", ratio_rounded("revenue_cents", "job_count", 4, then_divide_by=100)
    )


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, ledger: str, report: str) -> None:
    weeks = merge_into_partitions(
        spark, ledger, LEDGER_SCHEMA, "week", batch_partials(batch), batch_id,
        keys=["occupation", "country", "job_hash"], sums=["revenue_cents"],
    )
    if not weeks:
        return
    touched = read_current(spark, ledger, LEDGER_SCHEMA, "week", among("week", weeks))
    rows = weeks_from_ledger(touched).select(
        "occupation", "country", "revenue_cents", "job_count", "revenue_per_job", "week"
    )
    replace_partitions(rows, report, "week", weeks)


def stream_revenue(spark: SparkSession, folder: str, base: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    prepare_session(spark)
    work_dir(spark)
    ledger, report = f"{base}/ledger", f"{base}/weekly"
    stream = read_table_stream(spark, folder, "job_revenue_daily", glob, max_files_per_trigger)
    run_available(stream, lambda df, bid: process_batch(spark, df, bid, ledger, report), f"{base}/checkpoint")
    return read_current(spark, report, REPORT_SCHEMA, "week").select(
        "week", "occupation", "country", "revenue_cents", "job_count", "revenue_per_job"
    )


def run_revenue_per_job_incremental(spark: SparkSession, source: str) -> DataFrame:
    # layout 4: ledger merged per week, two slots each
    base = job_dir(spark, "revenue_per_job_incremental", source, "4")
    return stream_revenue(spark, source, state_folder(spark, base, table_path(source, "job_revenue_daily")))
