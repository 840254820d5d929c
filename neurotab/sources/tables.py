"""Read and write named Parquet tables, and move small tables between the driver and Spark."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from neurotab.functions.columns import quote_identifier
from neurotab.session import run_concurrently
from neurotab.sources import folders

MAX_COLLECTED_ROWS = 1_000_000
ROW_WISE_PLAN_NODES = ("Project", "Filter", "SubqueryAlias", "View")


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name`, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table. Passing `schema` avoids a schema inference job."""
    path = table_path(folder, name)
    folders.require_path(spark, path, f"the table {name}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return to_utc_ntz(reader.parquet(path))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and read it back. A local DataFrame (see `create_small_df`) is written as a single file."""
    (rows.coalesce(1) if rows.isLocal() else rows).write.mode("overwrite").parquet(
        table_path(folder, name)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path(folder, name))


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write several named tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark, (partial(write_table, df, folder, name) for name, df in tables.items())
    )


def to_utc_ntz(rows: DataFrame) -> DataFrame:
    """Convert timestamp columns to UTC TIMESTAMP_NTZ, so dates and hours do not depend on the session time zone."""
    ts_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, TimestampType)
    ]
    ntz_sql = "timestampadd(MICROSECOND, unix_micros({}), TIMESTAMP_NTZ '1970-01-01')"
    return (
        rows.withColumns(
            {name: F.expr(ntz_sql.format(quote_identifier(name))) for name in ts_cols}
        )
        if ts_cols
        else rows
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so it has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_small(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a DataFrame bounded by model size rather than data volume. Raise ValueError above `limit` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return collected


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the lookup table has at most `max_rows` rows, and a sort-merge join otherwise."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows.hint("merge")


def core_count(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return rows.sparkSession.sparkContext.defaultParallelism


def get_num_partitions(rows: DataFrame) -> int:
    """Return the number of partitions. Spark has to execute any upstream shuffle to determine it."""
    return rows.rdd.getNumPartitions()


def get_source_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's source files without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    return sum(
        source.relation().sizeInBytes() for source in sources if _is_file_source(source)
    )


def is_plain_parquet(rows: DataFrame) -> bool:
    """Return whether the plan only projects and filters a Parquet scan, so each row maps to a position in a file."""
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ROW_WISE_PLAN_NODES and node.deterministic():
        node = node.child()
    return _is_file_source(node) and node.relation().toString() == "parquet"


def _is_file_source(node) -> bool:
    return (
        node.nodeName() == "LogicalRelation"
        and node.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
