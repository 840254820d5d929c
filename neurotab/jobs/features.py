"""Jobs that improve the processed data itself. The table that each writes is an input for any of the model jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from neurotab.functions.columns import named
from neurotab.jobs.scoring import load_validated_scaler
from neurotab.operators.imputation import IMPUTATION_COLUMNS, impute_from_som
from neurotab.operators.selection import STEP_SCHEMA, select_forward
from neurotab.sources.models import load_codebook
from neurotab.sources.processed import LabelledDataset
from neurotab.sources.tables import create_small_df, write_table

DEFAULT_NUM_FEATURES = 8


def run_feature_selection(
    examples: LabelledDataset, output_dir: str, max_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Select up to `max_features` features by forward selection, using only complete rows with a non-null label.

    Writes those rows to the `selected` table with the row id, the unscaled features in selection order, and the label.
    Writes and returns the `selection_steps` table.
    """
    df = examples.complete().filter(named(examples.label).isNotNull())
    steps = select_forward(df, examples.features, examples.label, max_features)
    output_cols = [examples.row_id, *(step.feature for step in steps), examples.label]
    write_table(df.select(*map(named, output_cols)), output_dir, "selected")
    return write_table(
        create_small_df(df.sparkSession, steps, STEP_SCHEMA),
        output_dir,
        "selection_steps",
    )


def impute_missing_features(
    df: DataFrame,
    model_dir: str,
    output_dir: str,
    codebook_name: str,
    flags: Collection[str] = (),
) -> DataFrame:
    """Impute missing feature values from a saved SOM, write all rows to the `completed` table and return it.

    `n_missing` and `donor_unit` are inserted before the first feature, so a trailing label column stays last.
    """
    scaler = load_validated_scaler(df, model_dir)
    input_cols = df.drop(*IMPUTATION_COLUMNS).columns
    imputed_df = impute_from_som(
        df, scaler, load_codebook(df.sparkSession, model_dir, codebook_name), flags
    )
    first_feature_idx = min(map(input_cols.index, scaler.columns))
    output_cols = [
        *input_cols[:first_feature_idx],
        *IMPUTATION_COLUMNS,
        *input_cols[first_feature_idx:],
    ]
    return write_table(
        imputed_df.select(*map(named, output_cols)), output_dir, "completed"
    )
