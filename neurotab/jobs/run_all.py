"""Resumable end-to-end pipeline from raw CSV files to the network, component and SOM reports."""

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurotab.jobs import components, maps, networks
from neurotab.jobs.prepare import PROCESSED_TABLE, prepare_files
from neurotab.jobs.stages import finished, run_stage_once
from neurotab.operators.network_training import NetworkSettings
from neurotab.session import run_concurrently
from neurotab.sources.processed import CSV_SCHEMA, read_csv, read_labelled_dataset
from neurotab.sources.raw_csv import compute_folder_fingerprint
from neurotab.sources.tables import read_table, write_table

# Summary metrics per stage: (stage directory, source table, {metric name: aggregate expression}).
_STAGE_METRICS = (
    (
        "prepare",
        "rejected",
        {
            "rejected_files": "count_if(line_no = 1)",
            "rejected_lines": "count_if(line_no > 1)",
        },
    ),
    (
        "network",
        "loss_history",
        {
            "epochs": "count(*)",
            "train_rows": "max(n_train)",
            "train_loss": "max_by(train_loss, epoch)",
            "val_loss": "max_by(val_loss, epoch)",
            "test_accuracy_percent": "max(test_accuracy)",
        },
    ),
    (
        "components",
        "confusion_matrix",
        {
            "n_components": "max(n_components)",
            "test_rows": "sum(n_rows)",
            "test_accuracy": "max(accuracy)",
        },
    ),
    (
        "map",
        "error_history",
        {
            "epochs": "count(*)",
            "empty_units": "max_by(empty_units, epoch)",
            "quantization_error": "max_by(quantization_error, epoch)",
            "topographic_error": "max_by(topographic_error, epoch)",
        },
    ),
)


def run_all(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Run `prepare`, then `network`, `components` and `map` concurrently, each in a subdirectory named after the stage.

    Completed stages are skipped, and interrupted ones resume from their last epoch. Raises ValueError if `output_dir`
    holds stages built from a different raw directory, files or settings. Returns the `report` table, with one
    `value` per `stage` and `metric`.
    """
    processed_path = f"{output_dir}/prepare/{PROCESSED_TABLE}.csv"
    raw_inputs = {
        "raw_dir": raw_dir.rstrip("/"),
        "files": compute_folder_fingerprint(spark, raw_dir),
    }
    run_stage_once(
        spark,
        output_dir,
        "prepare",
        raw_inputs,
        partial(prepare_files, spark, raw_dir, f"{output_dir}/prepare"),
    )
    jobs = {
        "network": partial(networks.train_and_test, settings=settings),
        "components": components.reduce_and_classify,
        "map": maps.train_and_profile,
    }
    inputs = dict.fromkeys(jobs, raw_inputs) | {
        "network": raw_inputs | {"settings": asdict(settings)}
    }
    pending_stages = [
        stage for stage in jobs if not finished(spark, output_dir, stage, inputs[stage])
    ]
    examples = read_labelled_dataset(spark, processed_path) if pending_stages else None

    def run_stage(stage: str) -> None:
        run_stage_once(
            spark,
            output_dir,
            stage,
            inputs[stage],
            partial(jobs[stage], examples, f"{output_dir}/{stage}"),
        )

    run_concurrently(spark, [partial(run_stage, stage) for stage in jobs])

    metric_dfs = [
        _compute_stage_metrics(
            "prepare",
            read_csv(spark, processed_path, CSV_SCHEMA),
            {"processed_rows": "count(*)"},
        )
    ]
    metric_dfs += [
        _compute_stage_metrics(
            stage, read_table(spark, f"{output_dir}/{stage}", table), aggregates
        )
        for stage, table, aggregates in _STAGE_METRICS
    ]
    return write_table(reduce(DataFrame.union, metric_dfs), output_dir, "report")


def _compute_stage_metrics(
    stage: str, table: DataFrame, aggregates: dict[str, str]
) -> DataFrame:
    wide_df = table.selectExpr(
        *(
            f"double({aggregate}) AS {metric}"
            for metric, aggregate in aggregates.items()
        )
    )
    return wide_df.withColumn("stage", F.lit(stage)).unpivot(
        "stage", list(aggregates), "metric", "value"
    )
