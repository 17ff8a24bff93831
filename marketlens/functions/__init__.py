"""Column functions: string, date, math, array and map expressions."""

from marketlens.functions.columns import (
    array_has,
    array_join_terms,
    array_term_count,
    date_offset,
    date_parse,
    date_to_epoch,
    date_truncate,
    epoch_day,
    has_null_element,
    literal_array,
    map_literal,
    map_lookup,
    math_round,
    math_safe_divide,
    null_coalesce,
    ratio_rounded,
    ratio_text,
    str_concat,
    str_count_char,
    str_lower,
    str_split_first,
    try_bigint,
)

__all__ = [
    "array_has",
    "array_join_terms",
    "array_term_count",
    "date_offset",
    "date_parse",
    "date_to_epoch",
    "date_truncate",
    "epoch_day",
    "has_null_element",
    "literal_array",
    "map_literal",
    "map_lookup",
    "math_round",
    "math_safe_divide",
    "null_coalesce",
    "ratio_rounded",
    "ratio_text",
    "str_concat",
    "str_count_char",
    "str_lower",
    "str_split_first",
    "try_bigint",
]
