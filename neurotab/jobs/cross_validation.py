"""Group k-fold cross-validation. A random row split leaks a round's snapshots across folds and inflates metrics."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.functions.draws import DEFAULT_SEED
from neurotab.jobs.networks import DEFAULT_NETWORK
from neurotab.jobs.stages import fit_or_load_scaler
from neurotab.operators import metrics
from neurotab.operators.blocks import Sharding
from neurotab.operators.network import predict
from neurotab.operators.network_training import NetworkSettings, train_networks
from neurotab.operators.splits import assign_group_folds
from neurotab.session import materialize, run_concurrently
from neurotab.sources.models import save_networks
from neurotab.sources.processed import LabelledDataset
from neurotab.sources.tables import write_table

DEFAULT_NUM_FOLDS = 5


def cross_validate(
    examples: LabelledDataset,
    group_col: str,
    output_dir: str,
    settings: NetworkSettings = NetworkSettings(),
    n_folds: int = DEFAULT_NUM_FOLDS,
    seed: int = DEFAULT_SEED,
    sharding: Sharding = Sharding(),
) -> DataFrame:
    """Assign folds by `group_col` and score each fold with a scaler and network fitted only on the other folds.

    Writes and returns the `predictions` table; predictions are null if the other folds are empty. Also writes
    `fold_metrics`, where the row with a null fold holds the overall metrics. Each fold saves its model to its own
    directory and resumes from there on a rerun.
    """
    spark = examples.rows.sparkSession
    row_id = examples.row_id
    features = [name for name in examples.features if name != group_col]
    df = materialize(
        assign_group_folds(
            examples.labelled(keep=[group_col]), row_id, group_col, n_folds, seed
        ),
        "folds",
    )
    fold_sizes = dict(df.groupBy("fold").count().collect())

    def train_and_score_fold(fold: int) -> DataFrame:
        train_df = df.filter(f"fold != {fold}")
        test_df = df.filter(f"fold = {fold}")
        fold_dir = f"{output_dir}/fold-{fold}"
        n_train_rows = sum(fold_sizes.values()) - fold_sizes.get(fold, 0)
        if not n_train_rows:
            return test_df.selectExpr(
                "*", "double(NULL) AS probability", "int(NULL) AS predicted"
            )
        scaler = fit_or_load_scaler(train_df, features, fold_dir, seed)
        train_kwargs = {
            "seed": seed,
            "sharding": sharding,
            "n_rows": n_train_rows,
            "progress_dir": f"{fold_dir}/progress",
        }
        histories = train_networks(
            scaler.apply(train_df),
            row_id,
            features,
            "label",
            {DEFAULT_NETWORK: settings},
            **train_kwargs,
        )
        network = histories[DEFAULT_NETWORK][-1].network
        save_networks(spark, fold_dir, {DEFAULT_NETWORK: network})
        return predict(test_df, network, scaler.vector())

    scored_df = reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            [partial(train_and_score_fold, fold) for fold in sorted(fold_sizes) or [0]],
        ),
    )
    output_cols = [
        named(row_id),
        named(group_col),
        "label",
        "fold",
        "probability",
        "predicted",
    ]
    predictions_df = write_table(
        scored_df.select(*output_cols), output_dir, "predictions"
    )
    metric_exprs = F.count("*"), metrics.mean_squared_error(), metrics.accuracy()
    fold_metrics_df = (
        predictions_df.rollup("fold")
        .agg(*metric_exprs)
        .toDF("fold", "n_rows", "mse", "accuracy")
    )
    write_table(fold_metrics_df, output_dir, "fold_metrics")
    return predictions_df
