"""Data-quality checks on models.

The row-level checks return the offending rows (an empty result passes). The
suite runs many checks and reports one row per check with its failure count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.relational import join_bounded


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values found in more than one row, with their row counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (case-sensitive), with their row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def missing_keys(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Distinct non-NULL ``col`` values of ``child`` with no ``parent.field_name``.

    Only distinct keys are compared (child keys combined map-side), so a key
    held by a large share of child rows is one row in the anti join.
    """
    ids = child.select(col).where(F.col(col).isNotNull()).distinct()
    keys = parent.select(F.col(field_name).alias(col)).where(F.col(col).isNotNull()).distinct()
    return join_bounded(ids, keys, col, "left_anti")


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field_name``.

    The missing keys are found from distinct keys, then the child rows are
    picked with a semi join that broadcasts the missing set once counted
    small, so child rows are not shuffled by a possibly skewed key.
    """
    return join_bounded(child, missing_keys(child, col, parent, field_name), col, "left_semi")


@dataclass
class Check:
    """One declared check of a model column."""

    model: str
    column: str
    kind: str  # unique, not_null, accepted_values or relationships
    values: Sequence[str] = field(default_factory=tuple)
    parent: str | None = None
    parent_field: str | None = None


_REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint"


def quality_report(spark: SparkSession, models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run a suite of checks: one row ``(model, column_name, check_name, failures, passed)`` each.

    Failures count: distinct non-NULL values seen more than once (unique);
    NULL rows (not_null); distinct non-NULL values outside the list
    (accepted_values); child rows with a non-NULL key and no parent
    (relationships). All not_null and accepted_values checks of one model
    share a single aggregate pass over it.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        by_model.setdefault(check.model, []).append(check)

    for model, model_checks in by_model.items():
        df = models[model]
        scans = [c for c in model_checks if c.kind in ("not_null", "accepted_values")]
        if scans:
            measures = []
            for c in scans:
                if c.kind == "not_null":
                    m = F.count_if(F.col(c.column).isNull())
                else:
                    outside = F.col(c.column).isNotNull() & ~F.col(c.column).isin(list(c.values))
                    m = F.count_distinct(F.when(outside, F.col(c.column)))
                measures.append(m.cast("bigint").alias(f"m{len(measures)}"))
            wide = df.agg(*measures)
            rows = F.array(
                *[
                    F.struct(
                        F.lit(c.model).alias("model"),
                        F.lit(c.column).alias("column_name"),
                        F.lit(c.kind).alias("check_name"),
                        F.col(f"m{i}").alias("failures"),
                    )
                    for i, c in enumerate(scans)
                ]
            )
            parts.append(wide.select(F.inline(rows)))
        uniques = [c for c in model_checks if c.kind == "unique"]
        if uniques:
            parts.append(_unique_failures(df, model, [c.column for c in uniques]))
        for c in model_checks:
            if c.kind == "relationships":
                failing = _orphan_row_count(df, c.column, models[c.parent], c.parent_field)
            else:
                continue
            parts.append(
                failing.select(
                    F.lit(c.model).alias("model"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.kind).alias("check_name"),
                    F.col("failures").cast("bigint"),
                )
            )

    if not parts:
        return spark.createDataFrame([], _REPORT_SCHEMA).withColumn("passed", F.lit(True))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def _orphan_row_count(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Number of child rows whose non-NULL key has no parent, as one row.

    Child rows are first counted per key (combined map-side), so a key held by
    a large share of the rows travels as one count; only distinct keys meet
    the parent keys in the anti join.
    """
    per_key = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(field_name).alias(col)).where(F.col(col).isNotNull()).distinct()
    missing = join_bounded(per_key, keys, col, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failures"))


def _unique_failures(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """Unique checks of several columns of one model in one shuffle: each row
    yields a (column, value) pair per checked column, values are counted per
    pair, and repeated values are counted per column. Every checked column
    gets a row, 0 when nothing repeats."""
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("_p")
    ).select("_p.*")
    repeated = (
        pairs.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return F.broadcast(names).join(repeated, "column_name", "left").select(
        F.lit(model).alias("model"),
        "column_name",
        F.lit("unique").alias("check_name"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


def reconcile_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Row counts of two versions of a result and the second as a percentage of the first.

    Both sides are tagged and counted in one aggregate, so no join is needed.
    """
    tagged = left.select(F.lit(1).alias("_side")).unionByName(right.select(F.lit(2).alias("_side")))
    counts = tagged.agg(
        F.count_if(F.col("_side") == 1).cast("bigint").alias("first_rows"),
        F.count_if(F.col("_side") == 2).cast("bigint").alias("second_rows"),
    )
    return counts.withColumn(
        "pct", F.try_divide(F.col("second_rows") * 100.0, F.col("first_rows").cast("double"))
    )
