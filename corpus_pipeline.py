"""Build training sequences from raw documents: filter, remove exact and near duplicates, redact PII, and pack.

Each stage takes a Spark session, the output of the previous stage, and the input table directory. All stages but the
last preserve the `documents` schema, recomputing `n_chars` if they modify the text.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

Rerun the same command to resume an interrupted run from the last completed stage in OUTPUT-stages.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.jobs.stages import finished, run_stage_once
from neurotab.llm.exact_duplicates import drop_exact_duplicates
from neurotab.llm.near_duplicates import drop_near_duplicates
from neurotab.llm.personal_data import redact_personal_data
from neurotab.llm.quality_rules import filter_clean_documents
from neurotab.llm.queries import read_texts, build_training_sequences
from neurotab.session import build_session, run_folder
from neurotab.sources import folders
from neurotab.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including documents with null or empty text.

    Each row is evaluated independently and without truncation, so duplicate rows are kept or dropped together. Other
    columns pass through regardless of name, and empty input produces empty output.
    """
    return _recompute_char_counts(filter_clean_documents(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id (nulls last).

    Null, empty and blank texts are treated as equal, and identical rows collapse to one. Long texts are compared in
    full, in chunks. Other columns pass through regardless of name, and empty input produces empty output.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all rows with a null id or no words.

    Rows with the same id, including duplicates, are kept or dropped together. All shingles of long texts are used.
    Other columns pass through regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secret keys with type placeholders. No rows are dropped; null and clean texts are unchanged.

    Long texts are scanned in full, and duplicate rows are masked identically. Other columns pass through regardless of
    name, and empty input produces empty output.
    """
    return _recompute_char_counts(redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into sequences of power-of-two lengths; null or empty text yields only the end token.

    Long texts span as many sequences as needed, and rows with null ids and duplicate rows each produce their own.
    Other columns are ignored regardless of name, and empty input produces no sequences.
    """
    return build_training_sequences(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the sequences written to `output`.

    `output` is a new directory, by default under the shared directory. Intermediate results are checkpointed per stage
    under `output` + "-stages". A rerun skips completed stages and fails if the input files have changed.
    """
    output = (output or run_folder(spark, "sequences")).rstrip("/")
    work_dir = f"{output}-stages"
    docs = read_texts(spark, sf_dir, "documents")
    inputs = {"files": folders.fingerprint(spark, table_path(sf_dir, "documents"))}
    if not finished(spark, work_dir, "input", inputs) and folders.exists(spark, output):
        raise FileExistsError(
            f"{output} was not made by this pipeline. Choose a new folder."
        )
    run_stage_once(spark, work_dir, "input", inputs, lambda: None)
    for name, stage in STAGES:
        stage_dir = output if name == STAGES[-1][0] else f"{work_dir}/{name}"
        run_stage_once(
            spark,
            work_dir,
            name,
            inputs,
            partial(
                _write_atomically, spark, partial(stage, spark, docs, sf_dir), stage_dir
            ),
        )
        docs = spark.read.parquet(stage_dir)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args(argv)
    run(build_session("corpus pipeline"), options.tables, options.output)


def _write_atomically(
    spark: SparkSession, compute: Callable[[], DataFrame], folder: str
) -> None:
    """Write to `folder` atomically unless it already exists, so an interrupted run needs no cleanup."""
    if not folders.exists(spark, folder):
        with folders.drafted(spark, folder) as staging_dir:
            compute().write.parquet(staging_dir)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )


if __name__ == "__main__":
    main()
