"""Parsing, validation and type inference for the numbered lines that `sources.raw_csv` reads."""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import (
    is_finite_sql,
    named,
    quote_identifier,
    with_columns_evaluated_once,
)
from neurotab.functions.csv_text import (
    boolean_sql,
    decimal_sql,
    has_unclosed_quote,
    split_fields,
)

# Builders for the SQL expression that parses a field as each type.
_PARSERS = {
    "double": decimal_sql,
    "boolean": boolean_sql,
    "string": lambda field: field,
}
# Parsing more columns in one step makes its generated method too long for the JVM to compile.
COLUMNS_PER_STEP = 10
SHORT_FIELD_BYTES = 5

# One bit flag per field type. A column's combined flags determine its type; unlisted combinations fall back to string.
_BOOLEAN, _INTEGER, _DECIMAL, _TEXT = 1, 2, 4, 8
_TYPES = {
    0: "double",
    _BOOLEAN: "boolean",
    _INTEGER: "bigint",
    _DECIMAL: "double",
    _INTEGER | _DECIMAL: "double",
}


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add each line's `fields`, and `malformed`: `open_quote`, `field_count` or null for a well-formed line."""
    line = F.col("line")
    split_df = with_columns_evaluated_once(
        lines_df, {"fields": split_fields(line), "open_quote": has_unclosed_quote(line)}
    )
    malformed_sql = "CASE WHEN open_quote THEN 'open_quote' WHEN size(fields) != size(names) THEN 'field_count' END"
    return split_df.withColumn("malformed", F.expr(malformed_sql)).drop("open_quote")


def with_values(lines_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add `malformed`, the requested typed columns, and `unreadable`, the name of the first non-empty invalid column.

    `types` maps the columns requested from the reader, in the same order, to `double`, `boolean` or `string`. A value
    is null if its field is empty, missing or invalid for the type. Whitespace is not trimmed.
    """
    df = with_fields(lines_df).withColumn("unreadable", F.lit(None).cast("string"))
    for column_batch in batched(enumerate(types), COLUMNS_PER_STEP):
        raw_fields = {
            name: F.expr(f"nullif(get(fields, get(places, {i})), '')")
            for i, name in column_batch
        }
        df = _parse_columns(
            with_columns_evaluated_once(df, raw_fields),
            {name: types[name] for name in raw_fields},
        )
    return df


def _parse_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns to their types and record the first invalid one in `unreadable`, unless already set."""
    parse_exprs, values, errors = {}, {}, []
    for name, dtype in types.items():
        temp_col = f"_parsed_{len(parse_exprs)}"
        parse_exprs[temp_col] = F.expr(_PARSERS[dtype](quote_identifier(name)))
        values[name] = F.expr(
            f"IF({is_finite_sql(temp_col)}, {temp_col}, NULL)"
            if dtype == "double"
            else temp_col
        )
        errors.append(F.when(named(name).isNotNull() & values[name].isNull(), name))
    return (
        with_columns_evaluated_once(df, parse_exprs)
        .withColumns(values | {"unreadable": F.coalesce("unreadable", *errors)})
        .drop(*parse_exprs)
    )


def is_header_line() -> Column:
    """Return a predicate that matches the header and any repeated header lines."""
    return F.expr("line_no = 1 OR line = header")


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Return each column's `n_files`, `n_values`, `n_missing` and the narrowest type that fits it across all files.

    Malformed lines and repeated headers are ignored. For duplicate column names, the first occurrence is used.
    """
    valid_df = with_fields(lines_df.filter("header IS NOT NULL")).filter(
        (F.col("line_no") == 1) | (F.col("malformed").isNull() & ~is_header_line())
    )
    fields_df = valid_df.selectExpr(
        "line_no", "names", "posexplode(fields) AS (place, field)"
    ).selectExpr(
        "names[place] AS column_name",
        "line_no = 1 AS in_header",
        "IF(line_no = 1, NULL, field) AS field",
    )
    # Short values repeat, so aggregate first and type-check each once. Longer values are checked before aggregation.
    is_short_sql = f"octet_length(field) <= {SHORT_FIELD_BYTES}"
    counts_df = (
        fields_df.filter("column_name IS NOT NULL")
        .withColumn("kind", F.expr(f"IF({is_short_sql}, 0, {_type_flag_sql('field')})"))
        .groupBy(
            "column_name",
            "in_header",
            "kind",
            F.expr(f"IF({is_short_sql}, field, NULL) AS short_field"),
        )
        .count()
    )
    type_cases = " ".join(
        f"WHEN {flags} THEN '{name}'" for flags, name in _TYPES.items()
    )
    return counts_df.groupBy("column_name").agg(
        F.expr("sum(IF(in_header, count, 0)) AS n_files"),
        F.expr("sum(IF(kind > 0 OR short_field != '', count, 0)) AS n_values"),
        F.expr("sum(IF(short_field = '', count, 0)) AS n_missing"),
        F.expr(
            f"CASE bit_or(kind | {_type_flag_sql('short_field')}) {type_cases} ELSE 'string' END AS inferred_type"
        ),
    )


def _type_flag_sql(field: str) -> str:
    return rf"""CASE WHEN {field} IS NULL OR {field} = '' THEN 0
        WHEN {field} RLIKE r'\A[+-]?[0-9]++\z' AND try_cast({field} AS bigint) IS NOT NULL THEN {_INTEGER}
        WHEN {is_finite_sql(decimal_sql(field))} THEN {_DECIMAL}
        WHEN {boolean_sql(field)} IS NOT NULL THEN {_BOOLEAN}
        ELSE {_TEXT} END"""
