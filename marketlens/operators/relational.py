"""Relational operators the reports are built from.

Most are one or two DataFrame calls; they exist where the semantics need care
(ties, NULLs, bag semantics) or where the physical plan matters at scale
(bounded broadcasts, aggregation before joins, grouping sets over one scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in rows, that may be copied to every executor. A side is only
# broadcast after it has been counted below this bound.
BROADCAST_ROW_LIMIT = 2_000_000


def join_bounded(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join, broadcasting ``small`` only when it is counted at most ``max_rows``.

    Above the bound the plan stays a shuffled join that AQE can re-plan and
    split when keys are skewed. The count is one cheap pass over the small
    side; it is the size check that makes the broadcast safe at any scale.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return large.join(small, on, how)


def join_membership_flag(facts: DataFrame, members: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether the row's ``key`` is among ``members``.

    Members are deduplicated first, so the join neither drops nor multiplies
    fact rows; a NULL key is never a member.
    """
    marked = members.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return facts.join(marked, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows holding the largest ``order`` value of their key, keeping every tie.

    ``rank() == 1`` (not ``row_number`` or ``max_by``) keeps tied rows. Spark
    plans it with a group limit on both sides of the shuffle, so each map task
    forwards only its newest rows per key, which also tames skewed keys.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def unnest_array(df: DataFrame, col: str, alias: str) -> DataFrame:
    """A row per element; NULL and empty arrays give no row (``CROSS JOIN UNNEST``)."""
    return df.withColumn(alias, F.explode(F.col(col)))


def agg_subtotals(
    df: DataFrame,
    group: str | Sequence[str],
    detail: str,
    measure: Column,
    label: str = "SUBTOTAL",
    subtotal_flag: str = "is_subtotal",
) -> DataFrame:
    """Detail rows per ``(group..., detail)`` plus one recounted subtotal per group.

    One scan feeds both levels through grouping sets; ``grouping(detail)``
    tells a subtotal from a detail row whose ``detail`` value is NULL. There
    is no grand total. The measure column is named ``_measure``.
    """
    groups = [group] if isinstance(group, str) else list(group)
    out = df.groupingSets([[*groups, detail], groups], *groups, detail).agg(
        measure.alias("_measure"), F.grouping(detail).alias("_level")
    )
    is_sub = F.col("_level") == 1
    return out.select(
        *[F.col(g) for g in groups],
        F.when(is_sub, F.lit(label)).otherwise(F.col(detail)).alias(detail),
        is_sub.alias(subtotal_flag),
        F.col("_measure"),
    )


_AGGREGATES = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


def agg_multi_dataset(
    datasets: dict[str, DataFrame],
    keys: Sequence[str],
    measures: dict[str, tuple[str, str, str]],
) -> DataFrame:
    """Group several separately filtered datasets on the same keys and combine
    their measures in one aggregate.

    ``measures`` maps an output column to ``(dataset, function, column)`` with
    function ``sum``, ``count``, ``min`` or ``max`` and column ``*`` for row
    counts. Inputs are tagged, unioned by name and aggregated once: one
    shuffle instead of one aggregate per dataset joined back on the keys. A
    key missing from a dataset gets 0 for its counts and NULL otherwise.
    """
    needed = {c for _, _, c in measures.values() if c != "*"}
    tagged = None
    for name, df in datasets.items():
        part = df.select(*keys, *[c for c in needed if c in df.columns]).withColumn("_dataset", F.lit(name))
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    exprs = []
    for out, (name, fn, col) in measures.items():
        value = F.lit(1) if col == "*" else F.col(col)
        exprs.append(_AGGREGATES[fn](F.when(F.col("_dataset") == name, value)).alias(out))
    return tagged.groupBy(*keys).agg(*exprs)


def unpivot_metrics(
    df: DataFrame,
    ids: Sequence[str],
    metrics: Sequence[str],
    name_col: str = "metric_name",
    value_col: str = "value",
) -> DataFrame:
    """Wide to long, one row per metric, keeping NULL values."""
    casted = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return casted.unpivot(list(ids), list(metrics), name_col, value_col)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k
    followed by a merge of at most ``k`` rows per partition."""
    return df.orderBy(*order).limit(k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
