"""Strict CSV field parsing as column expressions.

Spark's CSV reader assumes one header for all files and accepts unclosed quotes and padded numbers, which makes it
unsuitable for the raw exports.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+)'
# Matches a fully quoted field's opening quote or, continuing from the previous match, its next quote or quote pair.
_QUOTING_PATTERN = r'(\n)"(?=(?:[^"\n]++|"")*+"(?![^\n]))|\G([^"\n]*+)"("?)'
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def has_unclosed_quote(line: Column) -> Column:
    """Return true if the line contains an unclosed double quote."""
    return line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, unquoting them but leaving them otherwise unchanged."""
    # Fields never contain a newline, so it is a safe placeholder for the delimiting commas.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), _FIELD_PATTERN, "\n$1")
    unquoted = F.substr(
        F.regexp_replace(delimited, _QUOTING_PATTERN, "$1$2$3"), F.lit(2)
    )
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def decimal_sql(field: str) -> str:
    """Return SQL that parses an ASCII decimal number as a double, or null if invalid. Overflow yields infinity."""
    return f"CASE WHEN {field} RLIKE r'{_DECIMAL_PATTERN}' THEN double({field}) END"


def boolean_sql(field: str) -> str:
    """Return SQL that parses "true" or "false" (case-insensitive) as a boolean, or null if invalid."""
    return rf"CASE WHEN {field} RLIKE r'\A(?i)false\z' THEN false WHEN {field} RLIKE r'\A(?i)true\z' THEN true END"
