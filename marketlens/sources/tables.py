"""Declared schemas of the input tables and readers that keep scans prunable.

Inputs are never schema-inferred: each project table has a ``StructType`` and
is read with it. A column stored with another type fails the read; a column
missing from the files reads as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "resumes": _schema(
        ("account_id", _L), ("date", _D), ("country", _S), ("searchable", _S),
        ("degree", _S), ("last_title", _S), ("summary", _S),
    ),
    "impressions": _schema(
        ("date", _D), ("account_id", _L), ("title_id", _L), ("country", _S), ("grp", _S),
        ("clicked", _I), ("device", _S), ("title", _S), ("logged_at", T.TimestampType()),
    ),
    "occupation_monthly": _schema(
        ("month", _D), ("top_level_label", _S), ("occupation_label", _S), ("country", _S),
        ("job_type", _S), ("engaged", _L), ("engaged_connected", _L),
    ),
    "rule_snapshots": _schema(
        ("unixtime", _L), ("rule_id", _L), ("visibility", _S), ("tag_ids", T.ArrayType(_S)),
        ("tags", T.ArrayType(_S)), ("deleted_at", _L), ("field", _S),
        ("words_left", T.ArrayType(_S)), ("words_right", T.ArrayType(_S)), ("template", _S),
    ),
    "visibility_updates": _schema(
        ("unixtime", _L), ("job_id", _L), ("feed_id", _L), ("visibility", _I),
        ("rule_ids", T.ArrayType(_S)), ("current_country", _S),
    ),
    "partner_apps": _schema(
        ("unixtime", _L), ("app_id", _L), ("feed_ids", T.ArrayType(_L)), ("labels", T.ArrayType(_S)),
    ),
    "job_snapshots": _schema(
        ("unixtime", _L), ("hour", _S), ("job_id", _L), ("country", _S), ("feed_id", _L),
        ("feed_type", _S), ("occupations", T.ArrayType(_S)), ("classes_attached", _I),
        ("classes_defined", _I), ("visibility_level", _S), ("sponsored_status", _S),
        ("dupe_status", _I), ("age_days", _I),
    ),
    "job_revenue_daily": _schema(
        ("day", _S), ("country", _S), ("occupations", T.ArrayType(_S)), ("job_hash", _S),
        ("revenue_cents", _L),
    ),
    "shop_customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("signup_date", _D), ("country", _S), ("state", _S), ("marketing_channel", _S),
    ),
    "shop_orders": _schema(("order_id", _L), ("customer_id", _L), ("order_date", _D), ("status", _S)),
    "shop_order_items": _schema(
        ("order_item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("unit_price", T.DecimalType(10, 2)),
    ),
    "shop_products": _schema(
        ("product_id", _L), ("product_name", _S), ("category", _S), ("launch_date", _D),
        ("is_active", T.BooleanType()), ("tags", T.ArrayType(_S)),
    ),
}


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "table:"


def scan_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema.

    ``source`` is either a folder of ``<name>.parquet`` files, or
    ``table:`` / ``table:<catalog>.<database>`` to read ``name`` from the
    session catalog (bare or qualified). Catalog tables are projected onto the
    declared columns and types. Tables without a declared schema (the shared
    order tables) keep their stored schema.
    """
    if source.startswith(CATALOG_PREFIX):
        qualifier = source[len(CATALOG_PREFIX):].strip(".")
        df = spark.table(f"{qualifier}.{name}" if qualifier else name)
        if name in SCHEMAS:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        return df
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source, name))


def epoch_seconds(value: str | dt.date | dt.datetime) -> int:
    """UTC epoch seconds of a date or ``YYYY-MM-DD[ HH:MM:SS]`` text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        moment = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    else:
        moment = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    return int(moment.timestamp())


def scan_time_range(
    df: DataFrame,
    col: str,
    start=None,
    end=None,
    closed: str = "both",
) -> DataFrame:
    """Keep a time range on a raw column so that the bound reaches the Parquet scan.

    ``closed`` is ``both``, ``left`` (half-open), ``right`` or ``neither``; a
    missing bound is open-ended. Bounds are compared on the column as stored
    (date, epoch number or sortable text), never under a function of it.
    """
    cond: Column | None = None
    if start is not None:
        c = F.col(col) >= F.lit(start) if closed in ("both", "left") else F.col(col) > F.lit(start)
        cond = c
    if end is not None:
        c = F.col(col) <= F.lit(end) if closed in ("both", "right") else F.col(col) < F.lit(end)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def scan_trailing_window(df: DataFrame, col: str, months: int, as_of) -> DataFrame:
    """Keep rows of the ``months`` months up to ``as_of`` (no upper bound)."""
    since = F.add_months(F.lit(as_of).cast("date"), -months)
    return df.where(F.col(col) >= since)
