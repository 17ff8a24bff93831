"""CSV files with a header line: seeds loaded into the raw layer with declared schemas.

CSV has no agreed way to tell a NULL from an empty text, and a line break
within quotes keeps a file from being split over tasks. ``write_seed`` spells
out both, so that ``read_seed`` returns every value unchanged and large files
are read in parallel: NULL is ``\\N``, and in texts ``%0A``, ``%0D``, ``%5C``
and ``%25`` stand for a line feed, a carriage return, a backslash and a percent
sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"
#: in the order of writing; reading goes back from the last one
ESCAPES = (("%", "%25"), ("\\", "%5C"), ("\r", "%0D"), ("\n", "%0A"))
#: both ways, so that only quotes are special and blanks stay
_FORMAT = {
    "header": True, "nullValue": NULL_MARK, "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "dateFormat": "yyyy-MM-dd",
}


def load_csv_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV of any origin with a fixed schema. Quoted values may hold
    line breaks. A malformed row, or a header that names other columns or
    another order, fails the load."""
    return spark.read.csv(path, header=True, schema=schema, mode="FAILFAST", enforceSchema=False, multiLine=True)


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def _escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def write_seed(df: DataFrame, path: str) -> None:
    """Write a table as CSV files with a header line to a new folder."""
    _texts(df, _escaped).write.options(**_FORMAT, emptyValue='""').csv(path)


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of ``write_seed``, matching columns by the names in their header.

    Further columns are ignored, and nothing at all between two commas is NULL,
    as other writers have it. A missing column, a row with too few or too
    many values, or files with unlike headers stop the load with an error, as
    does a value that is not of its declared type in any column that is used.
    """
    header = spark.read.csv(path, header=True, quote='"', escape='"').columns
    missing = [f.name for f in schema if f.name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    declared = {f.name: f for f in schema}
    in_file = T.StructType([T.StructField(name, declared[name].dataType if name in declared else T.StringType()) for name in header])
    rows = spark.read.options(**_FORMAT, emptyValue="", mode="FAILFAST", enforceSchema=False, columnPruning=False).schema(in_file).csv(path)
    return _texts(rows.select(*[f"`{f.name}`" for f in schema]), _unescaped)
