"""Stages that add a `split_name` column, producing splits of exactly the requested size."""

from pyspark.ml import Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasSeed
from pyspark.sql import DataFrame

from neurotab.functions.draws import DEFAULT_SEED
from neurotab.ml.base import HasIdCol, Stage, param
from neurotab.operators.splits import split_exact, split_stratified


class ExactSplitter(Stage, Transformer, HasIdCol, HasSeed):
    """Assigns each row to the `train`, `validation` or `test` split."""

    trainShare = param(
        "trainShare", TypeConverters.toFloat, "the share of training rows, rounded down"
    )
    validationShare = param(
        "validationShare",
        TypeConverters.toFloat,
        "the share of validation rows, rounded down",
    )
    defaults = {"trainShare": 0.8, "validationShare": 0.1, "seed": DEFAULT_SEED}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fractions = self.value("trainShare"), self.value("validationShare")
        return split_exact(
            dataset, self.value("idCol"), *fractions, self.getSeed()
        ).rows


class StratifiedSplitter(Stage, Transformer, HasIdCol, HasLabelCol, HasSeed):
    """Assigns each row to the `train` or `test` split, preserving class proportions."""

    testShare = param(
        "testShare", TypeConverters.toFloat, "the share of test rows, rounded up"
    )
    defaults = {"testShare": 0.3, "seed": DEFAULT_SEED}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.value("idCol"), self.getLabelCol()
        return split_stratified(
            dataset, *columns, self.value("testShare"), self.getSeed()
        ).rows.drop("label_test_rows")
