"""Column expressions for strings and arrays, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import named

ASCII_WHITESPACE = " \t\n\v\f\r"


def sanitize_text(column: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(named(column).cast("string"), F.lit("")))


def document_key(doc_id_col: str, text_col: str) -> Column:
    """Build a key that identifies a document even if its id is null or reused. Keys sort by id, nulls last."""
    is_null_id = named(doc_id_col).isNull()
    return F.struct(
        is_null_id.alias("unnamed"),
        named(doc_id_col).alias("id"),
        F.xxhash64(sanitize_text(text_col)).alias("version"),
    )


def select_keyed_texts(docs_df: DataFrame, doc_id_col: str, text_col: str) -> DataFrame:
    """Select each row's `document_key` as `doc` and its sanitized text as `text`."""
    return docs_df.select(
        document_key(doc_id_col, text_col).alias("doc"),
        sanitize_text(text_col).alias("text"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside a lambda, Spark would recompute or copy it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a selected expression so that Spark does not inline a copy of it into each downstream filter."""
    return F.explode(F.array(value))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes O(n log n) steps; appending would take O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def chunks(text: Column, chunk_chars: int) -> Column:
    """Split text into chunks of `chunk_chars` code points plus any remainder, in one pass. Empty text has no chunks."""
    if chunk_chars < 1:
        raise ValueError("A chunk holds at least one character.")
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
