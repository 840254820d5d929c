"""PCA job: project a labelled table onto its top principal components and train a classifier on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurotab.functions.columns import named
from neurotab.functions.draws import DEFAULT_SEED
from neurotab.operators.logistic import classify
from neurotab.operators.metrics import confusion_matrix
from neurotab.operators.pca import VARIANCE_TO_KEEP, fit_components, score_names
from neurotab.operators.prepare import preview
from neurotab.operators.splits import split_stratified
from neurotab.sources.processed import LabelledDataset
from neurotab.sources.tables import write_table, write_tables


def reduce_and_classify(
    examples: LabelledDataset,
    output_dir: str,
    variance: float = VARIANCE_TO_KEEP,
    test_share: float = 0.3,
    fit_on_train: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit logistic regression on the top principal components and evaluate it on a stratified holdout set.

    Keeps enough components for the cumulative explained variance ratio to exceed `variance`. Scaling and PCA are fitted
    on all rows, or only on the training set if `fit_on_train` is set. Writes the `preview`, `variance`, `loadings` and
    `projection_2d` tables, then writes and returns the `confusion_matrix` table.
    """
    spark = examples.rows.sparkSession
    row_id = examples.row_id
    df = examples.labelled()
    split = split_stratified(df, row_id, "label", test_share, seed)
    classes = (0, 1) if set(split.classes) < {0, 1} else split.classes
    pca = fit_components(split.part("train") if fit_on_train else df, examples.features)
    n_components = pca.needed_for(variance)

    reports = {
        "preview": preview(examples.rows, row_id),
        "variance": pca.spectrum(spark, variance),
        "loadings": pca.loading_table(spark),
        "projection_2d": pca.project(df, 2).select(
            named(row_id), "pc1", "pc2", "label"
        ),
    }
    write_tables(reports, output_dir)

    train_df, test_df = (
        pca.project(split.part(name), n_components) for name in ("train", "test")
    )
    confusion_df = confusion_matrix(
        classify(train_df, test_df, score_names(n_components), "label", classes),
        classes,
    ).select(
        "actual",
        "predicted",
        "n_rows",
        "actual_total",
        F.lit(n_components).alias("n_components"),
        "accuracy",
    )
    return write_table(confusion_df, output_dir, "confusion_matrix")
