"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def str_concat(*cols) -> Column:
    """``a || b``: NULL as soon as any part is NULL (unlike ``concat_ws``)."""
    return F.concat(*[_c(c) for c in cols])


def str_lower(col) -> Column:
    return F.lower(_c(col))


def str_count_char(col, ch: str) -> Column:
    """Occurrences of a character, as ``length(c) - length(replace(c, ch, ''))``."""
    c = _c(col)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def str_split_first(col, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(_c(col), sep, 1)


def _rounded_units(n: Column, d: Column, scale: int) -> Column:
    """``|n / d|`` in units of ``1/scale``, rounded half away from zero.

    Works in exact decimal arithmetic: the numerator is first made an exact
    multiple of the divisor, so the final division has no remainder.
    """
    twice = (F.abs(n).cast("decimal(38,0)") * (2 * scale)) + F.abs(d).cast("decimal(38,0)")
    div = (F.abs(d) * 2).cast("decimal(38,0)")
    return ((twice - F.pmod(twice, div)) / div).cast("bigint")


def ratio_text(num, den, digits: int = 4) -> Column:
    """``num / den`` of two integers as text with exactly ``digits`` decimals.

    The exact ratio is rounded half away from zero (1/32 gives 0.0313), with no
    binary floating point involved. NULL when either side is NULL or the
    divisor is 0.
    """
    n, d = _c(num).cast("bigint"), _c(den).cast("bigint")
    scale = 10**digits
    units = _rounded_units(n, d, scale)
    negative = ((n < 0) != (d < 0)) & (units != 0)
    text = F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")),
        F.floor(units / scale).cast("bigint").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(units, F.lit(scale)).cast("string"), digits, "0"),
    )
    return F.when(d != 0, text)


def ratio_rounded(num, den, digits: int = 4, then_divide_by: int = 1) -> Column:
    """``round(num / den, digits) / then_divide_by`` of two integers as a double.

    The exact quotient is rounded half away from zero to ``digits`` decimals;
    the double of that rounded value is then divided by ``then_divide_by``, in
    that order. NULL when either side is NULL or ``den`` is 0.
    """
    n, d = _c(num).cast("bigint"), _c(den).cast("bigint")
    scale = 10**digits
    units = _rounded_units(n, d, scale)
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    rounded = signed.cast("double") / float(scale)  # the double of the rounded decimal
    if then_divide_by != 1:
        rounded = rounded / float(then_divide_by)
    return F.when(d != 0, rounded)


def date_parse(col, pattern: str) -> Column:
    return F.to_timestamp(_c(col), pattern)


def date_truncate(col, unit: str) -> Column:
    """Start of the day, Monday-based week or month of a date, as a date."""
    c = _c(col)
    if unit == "day":
        return c.cast("date")
    return F.trunc(c.cast("date"), unit)


def date_offset(as_of, months: int) -> Column:
    """``as_of`` (a date, text or column) moved by ``-months`` months."""
    base = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.add_months(base, -months)


def date_to_epoch(text: str, zone: str = "UTC") -> Column:
    """Epoch seconds of a local date or datetime text in ``zone``."""
    return F.unix_seconds(F.to_utc_timestamp(F.to_timestamp(F.lit(text)), zone))


def epoch_day(col) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_c(col) / 86400).cast("int"))


def math_round(col, digits: int) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(_c(col), digits)


def math_safe_divide(a, b) -> Column:
    """``a / b``, NULL when ``b`` is 0 (ANSI mode would raise)."""
    return F.try_divide(_c(a), _c(b))


def null_coalesce(col, default) -> Column:
    return F.coalesce(_c(col), F.lit(default))


def array_has(col, value) -> Column:
    """Three-valued membership: NULL when the array is NULL, or holds a NULL but
    not the value; negate with ``~`` and treat NULL as not kept."""
    return F.array_contains(_c(col), value)


def array_term_count(col) -> Column:
    return F.size(_c(col))


def array_join_terms(col, sep: str) -> Column:
    return F.array_join(_c(col), sep)


def map_literal(mapping: Mapping[str, str]) -> Column:
    """A literal ``map<string,string>`` column from a small, fixed dictionary."""
    if not mapping:
        return F.create_map().cast("map<string,string>")
    parts: list[Column] = []
    for key, value in mapping.items():
        parts += [F.lit(key), F.lit(value)]
    return F.create_map(*parts)


def map_lookup(col, mapping: Mapping[str, str]) -> Column:
    """The dictionary value of ``col``, or ``col`` itself when it is no key."""
    c = _c(col)
    return F.coalesce(F.try_element_at(map_literal(mapping), c), c)


def try_bigint(col) -> Column:
    """Text read as an integer; NULL for anything that is not one."""
    return _c(col).try_cast("bigint")


def has_null_element(col) -> Column:
    return F.exists(_c(col), lambda x: x.isNull())


def literal_array(values: Sequence, kind: str = "string") -> Column:
    if not values:
        return F.array().cast(f"array<{kind}>")
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")
