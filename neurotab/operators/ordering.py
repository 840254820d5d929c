"""Consecutive row numbering and lagged values, without sorting a whole table or a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurotab.functions.columns import named, quote_identifier, vector
from neurotab.functions.draws import DEFAULT_SEED, seeded_hash
from neurotab.session import materialize
from neurotab.sources.tables import create_small_df, get_num_partitions

BATCH_SIZE = 32
BUCKET_BITS = 14
MAX_BROADCAST_BUCKETS = 1 << 16
# Every task has rows in every hash bucket, so the bucket count must stay far below the number of rows per task.
MAX_BUCKET_BITS = 15


def with_position(
    rows: DataFrame,
    bucket: Column,
    order: Sequence[Column],
    weight: Column | None = None,
) -> tuple[DataFrame, int]:
    """Add a zero-based `row_pos`, ordered by `bucket` and then `order`. Return the result and the total row count.

    `bucket` must be an integer with few rows per value. Rows are numbered within their bucket and offset by the sizes
    of the preceding buckets. `weight` is the number of rows that each input row represents, 1 by default.
    """
    rows = rows.withColumns(
        {
            "_bucket": bucket.cast("long"),
            "_copies": F.lit(1) if weight is None else weight,
        }
    )
    offsets_df, total = _bucket_offsets(
        rows.groupBy("_bucket").agg(F.sum("_copies").alias("size"))
    )
    window = (
        Window.partitionBy("_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_df = rows.withColumn(
        "row_pos", F.sum("_copies").over(window) - F.col("_copies")
    ).join(offsets_df, "_bucket")
    return (
        numbered_df.withColumn("row_pos", F.expr("_start + row_pos")).drop(
            "_bucket", "_copies", "_start"
        ),
        total,
    )


def _bucket_offsets(sizes: DataFrame) -> tuple[DataFrame, int]:
    """Return bucket offsets and the total size. Offsets are broadcast for few buckets, else computed recursively."""
    collected_sizes = sorted(sizes.take(MAX_BROADCAST_BUCKETS + 1))
    if len(collected_sizes) <= MAX_BROADCAST_BUCKETS:
        *offsets, total = accumulate((size for _, size in collected_sizes), initial=0)
        records = zip((bucket for bucket, _ in collected_sizes), offsets, strict=True)
        return (
            F.broadcast(
                create_small_df(
                    sizes.sparkSession, records, "_bucket long, _start long"
                )
            ),
            total,
        )
    buckets_df = materialize(
        sizes.withColumnRenamed("_bucket", "inner"), "bucket-sizes"
    )
    offsets, total = with_position(
        buckets_df, F.shiftright("inner", BUCKET_BITS), [F.col("inner")], F.col("size")
    )
    return (
        offsets.select(
            F.col("inner").alias("_bucket"), F.col("row_pos").alias("_start")
        ),
        total,
    )


def ordered_batches(
    rows: DataFrame, row_id: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add `row_pos`, `batch_id` and `batch_rows`, ordered by a unique integer id. A final partial batch is kept."""
    numbered_df, total = with_position(
        rows, F.shiftright(named(row_id), BUCKET_BITS), [named(row_id)]
    )
    return numbered_df.withColumn(
        "batch_id", F.expr(f"row_pos DIV {batch_size}")
    ).withColumn(
        "batch_rows",
        F.expr(f"int(least({batch_size}, {total} - batch_id * {batch_size}))"),
    )


def shuffled_batches(
    rows: DataFrame,
    row_id: str,
    epochs: int,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Repeat the rows for each `epoch`, adding a reshuffled `row_pos`, its `batch_id`, and `n_batches`."""
    bits = _choose_bucket_bits(rows)
    sort_key = seeded_hash(seed, "batches", F.col("epoch"), named(row_id))
    bucket = F.shiftleft(F.col("epoch").cast("long"), bits) + F.shiftrightunsigned(
        sort_key, 64 - bits
    )
    exploded_df = rows.selectExpr(f"explode(sequence(0, {epochs - 1}, 1)) epoch", "*")
    numbered_df, total = with_position(exploded_df, bucket, [sort_key])
    rows_per_epoch = total // epochs
    return (
        numbered_df.withColumn(
            "row_pos", F.expr(f"row_pos - epoch * {rows_per_epoch}L")
        )
        .withColumn("batch_id", F.expr(f"row_pos DIV {batch_size}"))
        .withColumn("n_batches", F.lit(-(-rows_per_epoch // batch_size)).cast("long"))
    )


def with_random_position(rows: DataFrame, sort_key: Column) -> DataFrame:
    """Add `row_pos`, ordered by a random 64-bit `sort_key`. The input rows must be distinct."""
    bucket = F.shiftrightunsigned(sort_key, 64 - MAX_BUCKET_BITS)
    return with_position(rows, bucket, [sort_key, *map(named, rows.columns)])[0]


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], parts: int
) -> dict[str, list[float]]:
    """Return each finite column's distinct values at ranks ceil(k * n / parts) of n sorted rows, for 0 < k < parts."""
    order = [F.col("column_no"), F.col("value")]
    counts_df = (
        rows.select(F.posexplode(vector(columns)).alias("column_no", "value"))
        .groupBy(*order)
        .count()
    )
    numbered_df, total = with_position(
        _assign_range_buckets(counts_df, order), F.col("_range"), order, F.col("count")
    )
    n_rows = total // len(columns)
    quantiles = {name: [] for name in columns}
    ranks = ", ".join(f"{-(-k * n_rows // parts)}L" for k in range(1, parts))
    predicate = f"place -> column_no * {n_rows}L + place BETWEEN row_pos + 1 AND row_pos + count"
    for column_no, value in sorted(
        numbered_df.filter(f"exists(array({ranks}), {predicate})")
        .select(*order)
        .collect()
    ):
        quantiles[columns[column_no]].append(value)
    return quantiles


def with_row_ids(rows: DataFrame, row_id: str) -> DataFrame:
    """Add a surrogate key from 0 to n-1 that depends on row content rather than input order.

    Duplicate rows are aggregated to a count instead of being shuffled to one task, then expanded in bounded chunks.
    """
    columns = [named(name) for name in rows.columns]
    chunk_size = 1 << BUCKET_BITS
    distinct_df = rows.groupBy(*columns).agg(F.count("*").alias("_equal"))
    row_hash = F.xxhash64(*columns)
    bucket = F.shiftrightunsigned(row_hash, 64 - _choose_bucket_bits(rows))
    numbered_df, _ = with_position(
        distinct_df, bucket, [row_hash, *columns], F.col("_equal")
    )
    return (
        numbered_df.withColumn("_last", F.expr("row_pos + _equal - 1"))
        .withColumn(
            "_first", F.expr(f"explode(sequence(row_pos, _last, {chunk_size}))")
        )
        .repartition("_first")
        .select(
            F.expr(
                f"explode(sequence(_first, least(_first + {chunk_size - 1}, _last))) AS {quote_identifier(row_id)}"
            ),
            *columns,
        )
    )


def _choose_bucket_bits(rows: DataFrame) -> int:
    """Choose how many leading hash bits form the bucket id. The choice does not affect row positions."""
    return min(MAX_BUCKET_BITS, 6 + get_num_partitions(rows).bit_length())


def _assign_range_buckets(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition distinct rows into balanced `_range` buckets, materialized because the bounds are sampled."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], time: str, row_id: str, value: str
) -> DataFrame:
    """Add `previous`, the preceding value for the same key in time order. Each key's first row is dropped.

    Rows are deduplicated by key and time, keeping the lowest id. The lag is computed within balanced range partitions
    of key and time, then across partitions using their boundary rows. This spreads a hot key over the cluster, however
    dense its timestamps are.
    """
    deduped_df = rows.groupBy(*keys, time).agg(
        F.min(row_id).alias(row_id), F.min_by(value, row_id).alias(value)
    )
    deduped_df = _assign_range_buckets(
        deduped_df, [named(name) for name in (*keys, time)]
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(time)
    lagged_df = deduped_df.withColumns(
        {
            "previous": F.lag(value).over(range_window),
            "opens": F.lag(time).over(range_window).isNull(),
            "closes": F.lead(time).over(range_window).isNull(),
        }
    )
    key_window = Window.partitionBy(*keys).orderBy(time)
    boundary_df = (
        lagged_df.filter("opens OR closes")
        .withColumns(
            {
                "previous": F.lag(value).over(key_window),
                "follows": F.lag(time).over(key_window).isNotNull(),
            }
        )
        .filter("opens AND follows")
    )
    columns = [*keys, time, row_id, value, "previous"]
    return (
        lagged_df.filter("NOT opens")
        .select(*columns)
        .union(boundary_df.select(*columns))
    )


def top_per_group(
    rows: DataFrame, group: str, order: Sequence[Column], count: int, rank_col: str
) -> DataFrame:
    """Return the top `count` rows per group. Spark also applies the limit before the shuffle, which limits skew."""
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= count)
