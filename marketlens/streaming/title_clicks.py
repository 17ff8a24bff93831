"""Streaming daily impressions and clicks per title and device.

Each micro-batch is aggregated to partial counts per (date, title, device) and
folded into the daily table, partitioned by month: only the months the batch
touches are rewritten, each as the sums of its stored rows and the batch's.
A month records the last batch merged into it, so a replayed batch is not
counted twice. A row counts under its own event date however late it
arrives, and no state store with a watermark is needed, so no late row is
ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import job_dir, prepare_session, work_dir
from marketlens.sources.tables import table_path
from marketlens.streaming.common import merge_into_partitions, read_current, read_table_stream, run_available, state_folder

TABLE_SCHEMA = (
    "date date, title_id bigint, device string, impressions bigint, clicks bigint, last_batch bigint, month date"
)


def batch_partials(batch: DataFrame, batch_id: int) -> DataFrame:
    """Impressions and clicks of one batch per (date, title, device); clicks stay
    NULL when every clicked value is NULL."""
    return batch.groupBy("date", "title_id", "device").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("clicked").cast("bigint").alias("clicks")
    ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    partials = batch_partials(batch, batch_id).withColumn("month", F.trunc("date", "month"))
    partials = partials.select("month", "date", "title_id", "device", "impressions", "clicks")
    merge_into_partitions(
        spark, table, TABLE_SCHEMA, "month", partials, batch_id,
        keys=["date", "title_id", "device"], sums=["impressions", "clicks"],
    )


def stream_title_clicks(spark: SparkSession, folder: str, base: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over the impression files landing in ``folder`` and return
    the daily table."""
    prepare_session(spark)
    work_dir(spark)
    table = f"{base}/daily"
    stream = read_table_stream(spark, folder, "impressions", glob, max_files_per_trigger)
    run_available(stream, lambda df, bid: process_batch(spark, df, bid, table), f"{base}/checkpoint")
    return read_current(spark, table, TABLE_SCHEMA, "month").select(
        "date", "title_id", "device", "impressions", "clicks"
    )


def run_title_clicks_stream(spark: SparkSession, source: str) -> DataFrame:
    # layout 4: one merged daily table partitioned by month, two slots each
    base = job_dir(spark, "title_clicks_stream", source, "4")
    return stream_title_clicks(spark, source, state_folder(spark, base, table_path(source, "impressions")))


# DuckDB SQL of the final daily table: the same aggregate over the whole table read at once.
DAILY_TITLE_CLICKS_SQL = """
SELECT date, title_id, device, count(*) AS impressions, sum(clicked) AS clicks FROM impressions GROUP BY ALL
"""
