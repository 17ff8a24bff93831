"""Publishing models: temp views for intermediate layers, Parquet tables for marts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model under a name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store a model as Parquet, replacing the previous build, and read it back.

    Later steps read the stored files, so they check what was written and do
    not recompute the model's lineage.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)
