"""The processed data that the model jobs read: feature columns with the label last, as CSV or Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    IntegralType,
    StructField,
    StructType,
)

from neurotab.functions.columns import all_finite, named, require_columns
from neurotab.operators.imputation import IMPUTATION_COLUMNS
from neurotab.operators.ordering import with_row_ids
from neurotab.operators.prepare import numeric_features
from neurotab.session import materialize
from neurotab.snapshots import BOMB, FEATURES, PROCESSED_LABEL, ROW_ID
from neurotab.sources import folders

CSV_SCHEMA = StructType(
    [
        StructField(
            name, IntegerType() if name in (BOMB, PROCESSED_LABEL) else DoubleType()
        )
        for name in (*FEATURES, PROCESSED_LABEL)
    ]
)
DERIVED_ID = "derived_row_id"


def write_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `rows` as CSV part files with a header, overwriting any existing output, and read them back."""
    path = f"{folder}/{name}.csv"
    rows.write.csv(
        path,
        "overwrite",
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header. Infer the schema (an extra scan) unless one is given or the header matches `CSV_SCHEMA`."""
    folders.require_path(spark, path, "the CSV data")
    if schema is None and spark.read.csv(path, header=True).columns == CSV_SCHEMA.names:
        schema = CSV_SCHEMA
    return spark.read.csv(
        path, schema, header=True, inferSchema=schema is None, mode="FAILFAST"
    )


def read_csv_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read `path` as CSV if it ends in `.csv`, and as Parquet otherwise."""
    folders.require_path(spark, path, "the processed data")
    return (
        read_csv(spark, path)
        if path.rstrip("/").endswith(".csv")
        else spark.read.parquet(path)
    )


@dataclass(frozen=True)
class LabelledDataset:
    """A stored dataset with the names of its ID, feature and label columns."""

    rows: DataFrame
    row_id: str
    features: Sequence[str]
    label: str

    def complete(self) -> DataFrame:
        """Return the rows whose features are all finite."""
        return self.rows.filter(all_finite(self.features))

    def labelled(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ID, `keep` columns, features and `label` of the complete rows that have a label."""
        labelled_df = self.complete().dropna(subset=[self.label])
        columns = dict.fromkeys([self.row_id, *keep, *self.features])
        return labelled_df.select(
            *map(named, columns), named(self.label).alias("label")
        )


def read_labelled_dataset(
    spark: SparkSession, path: str, label: str | None = None, row_id: str | None = None
) -> LabelledDataset:
    """Read a CSV or Parquet dataset. All numeric columns except the ID, label and `IMPUTATION_COLUMNS` are features.

    `label` defaults to the last column. Without a unique integer `row_id` or a `snapshot_id` column, IDs are
    derived from the row contents, so that seeded splits and shuffles are still reproducible.
    """
    df = read_csv_or_parquet(spark, path)
    label = label or df.columns[-1]
    row_id = row_id or next(
        (name for name in (ROW_ID, DERIVED_ID) if name in df.columns), None
    )
    features = numeric_features(df, label, [row_id, *IMPUTATION_COLUMNS])
    if not features:
        raise ValueError(f"There is no numeric feature among the columns {df.columns}.")
    if row_id is None:
        return LabelledDataset(
            materialize(with_row_ids(df, DERIVED_ID), "examples"),
            DERIVED_ID,
            features,
            label,
        )
    require_columns(df, [row_id])
    if not isinstance(df.schema[row_id].dataType, IntegralType):
        raise ValueError(f"The id column {row_id} must hold integers.")
    return LabelledDataset(df, row_id, features, label)
