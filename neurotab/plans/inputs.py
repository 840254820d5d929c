"""Input loaders shared across analysis plans."""

from pyspark.sql import DataFrame, SparkSession

from neurotab.jobs.prepare import PROCESSED_TABLE, prepare_table
from neurotab.operators.prepare import unpack_vectors
from neurotab.session import run_folder
from neurotab.snapshots import PROCESSED_LABEL, read_archive
from neurotab.sources.processed import LabelledDataset, read_labelled_dataset
from neurotab.sources.tables import read_table, table_path

EMBEDDING_WIDTH = 64


def prepare_stored_examples(spark: SparkSession, data_dir: str) -> LabelledDataset:
    """Write the preprocessed archive to a table and read it back as a labelled dataset, as the model jobs do."""
    output_dir = run_folder(spark, "processed")
    prepare_table(read_archive(spark, data_dir), output_dir)
    return read_labelled_dataset(
        spark, table_path(output_dir, PROCESSED_TABLE), PROCESSED_LABEL
    )


def load_embeddings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return complete embeddings unpacked into one column per dimension, along with the column names."""
    return unpack_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_WIDTH
    )
