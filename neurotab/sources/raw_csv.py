"""Read raw CSV files, each with its own header, into a single DataFrame of numbered lines.

In addition to the columns that identify its file, each line has:

- `line_no`: 1-based line number, starting at the header. Empty files also have a line 1, so every file is represented.
- `line`: the text without its line ending. Empty lines after the header are dropped without renumbering the rest.
- `header`: the text of line 1, or null for an empty file.
- `names`: the header fields, with repeated names replaced by null.
- `places`: the 0-based index of each requested column's first occurrence in the header, or -1 if it is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neurotab.functions.columns import string_array_literal, with_columns_evaluated_once
from neurotab.functions.csv_text import split_fields
from neurotab.session import materialize
from neurotab.sources import folders
from neurotab.sources.tables import (
    broadcast_if_small,
    core_count,
    create_small_df,
    get_num_partitions,
)

CSV_FILES = "*.[cC][sS][vV]"
LARGE_FILE_BYTES = 8 << 20
PIECE_LINES = 1024
TASK_TEXT_BYTES = 32 << 20
MAX_BROADCAST_SPLITS = 1_000_000
MAX_BROADCAST_HEADERS = 10_000


def parse_delivered_files(
    deliveries: DataFrame, wanted: Sequence[str], large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse the file contents in the `csv_text` column of a batch or streaming DataFrame into lines.

    Large files are split into chunks and rebalanced across tasks; the rest are parsed without a shuffle. For streams,
    and for tables with fewer partitions than cores, the chunks of all files are repartitioned.
    """
    num_cores = core_count(deliveries)
    chunk_keys = [
        *(name for name in deliveries.columns if name != "csv_text"),
        "first_line_no",
    ]
    if deliveries.isStreaming:
        return _explode_numbered_lines(
            _split_into_chunks(deliveries).repartition(*chunk_keys), wanted
        )
    if get_num_partitions(deliveries) < num_cores:
        return _explode_numbered_lines(
            _split_into_chunks(deliveries).repartition(num_cores, *chunk_keys), wanted
        )
    is_large = F.coalesce(F.octet_length("csv_text"), F.lit(0)) > large_bytes
    rebalanced_chunks = _split_into_chunks(deliveries.filter(is_large)).hint(
        "rebalance", *chunk_keys
    )
    return _explode_numbered_lines(
        _split_into_chunks(deliveries.filter(~is_large)).union(rebalanced_chunks),
        wanted,
    )


def read_folder_lines(
    spark: SparkSession,
    folder: str,
    wanted: Sequence[str],
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Read the lines of a folder's `.csv` files (case-insensitive), with each file's relative path as `file_name`.

    Only partition-style subfolders (`day=1`) are included. Small files are read whole and large files in splits, with
    identical results. Hidden files (see `list_hidden_files`) are skipped.
    """
    files, file_name = _list_csv_files(spark, folder)
    file_uri = F.col("_metadata.file_path").alias("address")
    is_large = F.col("_metadata.file_size") > large_bytes
    num_cores = core_count(files)
    file_sizes = (
        files.select(file_uri, "length").select(file_name, "length").coalesce(num_cores)
    )
    total_small_bytes, num_large_files = file_sizes.selectExpr(
        f"coalesce(sum(length) FILTER (WHERE length <= {large_bytes}), 0)",
        f"count_if(length > {large_bytes})",
    ).first()

    small_files = (
        files.filter(~is_large)
        .select(file_uri, "content")
        .select(file_name, F.expr("string(content) AS csv_text"))
    )
    # Spark lists zero-byte files but never reads them.
    empty_files = (
        folders.input_files(files)
        .select(file_name)
        .join(file_sizes, "file_name", "anti")
    )
    chunks = _split_into_chunks(
        small_files.union(empty_files.withColumn("csv_text", F.lit("")))
    )
    # A task reads only a few dozen files, however small they are. Repartition to avoid many tiny output partitions.
    target_partitions = num_cores * (
        total_small_bytes // (num_cores * TASK_TEXT_BYTES) + 1
    )
    if get_num_partitions(small_files) > 2 * target_partitions:
        chunks = chunks.repartition(target_partitions, "file_name", "first_line_no")
    lines = _explode_numbered_lines(chunks, wanted)
    if not num_large_files:
        return lines
    large_file_lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=CSV_FILES
    ).filter(is_large)
    return lines.unionByName(
        _number_lines_across_splits(large_file_lines, file_name, wanted)
    )


def list_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of each CSV file prefixed with "_" or ".", which by convention marks it as incomplete."""
    file_uris = folders.glob_files(spark, folder, f"[_.]{CSV_FILES}")
    return create_small_df(spark, zip(file_uris), "address string").select(
        _relative_file_name(folders.depth(spark, folder))
    )


def compute_folder_fingerprint(spark: SparkSession, folder: str) -> int:
    """Return a hash that changes when a CSV file is added or removed, or its size or modification time changes."""
    files, file_name = _list_csv_files(spark, folder)
    non_empty_files = files.selectExpr(
        "_metadata.file_path AS address", "length", "modificationTime"
    )
    file_hashes = non_empty_files.select(
        F.xxhash64(file_name, "length", "modificationTime")
    ).coalesce(core_count(files))
    names = (
        folders.input_files(files)
        .select(file_name)
        .union(list_hidden_files(spark, folder))
    )
    return (
        file_hashes.union(names.select(F.xxhash64("file_name")))
        .toDF("hash")
        .agg(F.bit_xor("hash"))
        .first()[0]
        or 0
    )


def _list_csv_files(spark: SparkSession, folder: str) -> tuple[DataFrame, Column]:
    """Return a DataFrame with one row per non-empty CSV file, and the `file_name` column expression."""
    folders.require_path(spark, folder, "the folder of raw CSV files")
    files = spark.read.load(folder, format="binaryFile", pathGlobFilter=CSV_FILES)
    return files, _relative_file_name(folders.depth(spark, folder))


def _relative_file_name(depth: int) -> Column:
    """Return the URL-decoded path in `address`, relative to a folder `depth` levels deep."""
    relative_path = F.regexp_replace(
        "address", f"^[^/]*(//[^/]*)?/([^/]+/){{0,{depth}}}", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file's text into chunks of lines, each with the file header and its starting line number."""
    file_keys = [name for name in files.columns if name != "csv_text"]
    lines = F.expr(r"split(replace(coalesce(csv_text, ''), '\r\n', '\n'), '\n')")
    return (
        with_columns_evaluated_once(files, {"lines": lines})
        .withColumn(
            "first_line_no", F.expr(f"explode(sequence(1, size(lines), {PIECE_LINES}))")
        )
        .select(
            *file_keys,
            "first_line_no",
            F.expr("IF(size(lines) > 1, lines[0], nullif(lines[0], '')) AS header"),
            F.expr(f"slice(lines, first_line_no, {PIECE_LINES}) AS lines"),
        )
    )


def _explode_numbered_lines(chunks: DataFrame, wanted: Sequence[str]) -> DataFrame:
    return (
        _with_header_mapping(chunks, wanted)
        .selectExpr("*", "posexplode_outer(lines) AS (line_no, line)")
        .withColumn("line_no", F.expr("first_line_no + line_no"))
        .filter("line_no = 1 OR line != ''")
        .drop("lines", "first_line_no")
    )


def _number_lines_across_splits(
    text_df: DataFrame, file_name: Column, wanted: Sequence[str]
) -> DataFrame:
    """Number lines within each file split, then offset them by the line counts of the file's preceding splits.

    The lines are materialized first because a second scan might use different split boundaries. To avoid shuffling
    them, they are joined to small lookup tables of split offsets and distinct headers.

    Spark's line reader strips the byte-order mark (BOM) and does not report whether a file ends with a newline. Both
    are inferred from the file size minus the size of its lines, counting one line feed each: a BOM contributes 3 and
    a missing trailing newline contributes -1.
    """
    lines = text_df.selectExpr(
        "_metadata.file_path AS address",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "value",
    )
    lines = materialize(lines, "large-csv-lines")
    split_keys = ["address", "split_start"]
    file_window = Window.partitionBy("address")
    splits = (
        lines.groupBy(*split_keys, "file_size")
        .agg(
            F.expr("count(*) n_lines"),
            F.expr("max(serial) last_serial"),
            F.expr("sum(octet_length(value) + 1) size"),
        )
        .select(
            *split_keys,
            file_name,
            (
                F.sum("n_lines").over(file_window.orderBy("split_start"))
                - F.col("last_serial")
            ).alias("shift"),
            F.sum("n_lines").over(file_window).alias("last_line_no"),
            (F.col("file_size") - F.sum("size").over(file_window)).alias("excess"),
        )
    )
    splits = materialize(splits, "large-csv-splits")

    def number_lines(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
        bom_prefix = r"IF(line_no = 1 AND excess > 0, '\ufeff', '')"
        ends_in_crlf = (
            r"endswith(value, '\r') AND (line_no < last_line_no OR excess IN (0, 3))"
        )
        return (
            lines_df.join(
                broadcast_if_small(splits_df, MAX_BROADCAST_SPLITS), split_keys
            )
            .withColumn("line_no", F.expr("serial + shift"))
            .withColumn(
                "line",
                F.expr(
                    f"{bom_prefix} || IF({ends_in_crlf}, left(value, length(value) - 1), value)"
                ),
            )
        )

    first_lines = number_lines(lines.filter("split_start = 0"), splits).filter(
        "line_no = 1"
    )
    headers = materialize(
        first_lines.selectExpr("address", "line header", "unhex(md5(line)) layout"),
        "csv-headers",
    )
    header_mappings = _with_header_mapping(headers.drop("address").distinct(), wanted)
    return (
        number_lines(lines, splits.join(headers.drop("header"), "address"))
        .join(broadcast_if_small(header_mappings, MAX_BROADCAST_HEADERS), "layout")
        .filter("line_no = 1 OR line != ''")
        .select("file_name", "line_no", "line", "header", "names", "places")
    )


def _with_header_mapping(files: DataFrame, wanted: Sequence[str]) -> DataFrame:
    positions = F.transform(
        string_array_literal(wanted),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    names = F.expr(
        "transform(names, (name, place) -> IF(array_position(names, name) = place + 1, name, NULL))"
    )
    parsed_df = with_columns_evaluated_once(
        files, {"names": split_fields(F.col("header"))}
    )
    return parsed_df.withColumns({"names": names, "places": positions})
