"""MLlib estimators for the neural network classifier and the self-organizing map (SOM)."""

from dataclasses import astuple, replace

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
)
from pyspark.sql import DataFrame

from neurotab.functions.columns import named, predicted_label
from neurotab.functions.draws import DEFAULT_SEED
from neurotab.ml.base import (
    HasIdCol,
    Stage,
    param,
    to_vector,
    training_rows,
    with_vector_elements,
)
from neurotab.operators.network import Network, predict_probabilities
from neurotab.operators.network_training import NetworkSettings, train_networks
from neurotab.operators.som import Codebook, assign, random_codebooks
from neurotab.operators.som_training import MINI_BATCH, ONLINE, WHOLE_TABLE, train_maps

# Params used to build `NetworkSettings`, in field order.
_NETWORK_SETTINGS = (
    "hiddenSizes",
    "weightDecay",
    "dropout",
    "momentum",
    "learningRate",
    "batchSize",
    "epochs",
)
_SOM_SCHEDULES = {
    "online": ONLINE,
    "mini-batch": MINI_BATCH,
    "whole-table": WHOLE_TABLE,
}
# Maps each param to the field it overrides in the selected rule's schedule.
_SOM_PARAM_FIELDS = {"epochs": "epochs", "learningRate": "eta", "radius": "sigma"}


class NetworkClassifierModel(
    Stage, Model, HasFeaturesCol, HasProbabilityCol, HasPredictionCol
):
    """Adds the class probability vector and the predicted label (NaN and null, respectively, for non-finite input)."""

    sizes = param(
        "sizes",
        TypeConverters.toListInt,
        "the widths of the input, the hidden layers and the output",
    )
    parameters = param(
        "parameters",
        TypeConverters.toListFloat,
        "each neuron's weights and bias, layer by layer",
    )
    trainLosses = param(
        "trainLosses",
        TypeConverters.toListFloat,
        "the mean squared error of each training epoch",
    )

    @property
    def network(self) -> Network:
        """The trained network, in the form expected by the operators and `sources.models`."""
        return Network(tuple(self.value("sizes")), np.array(self.value("parameters")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = vector_to_array(named(self.getFeaturesCol()))
        return (
            dataset.withColumn("_one", predict_probabilities([self.network], inputs)[0])
            .withColumn("_zero", 1 - named("_one"))
            .withColumn(self.getProbabilityCol(), to_vector(["_zero", "_one"]))
            .withColumn(
                self.getPredictionCol(), predicted_label(named("_one")).cast("double")
            )
            .drop("_zero", "_one")
        )


class NetworkClassifier(
    Stage,
    Estimator,
    HasIdCol,
    HasFeaturesCol,
    HasLabelCol,
    HasProbabilityCol,
    HasPredictionCol,
    HasSeed,
):
    """A ReLU network for 0/1 labels, trained with MSE loss, with options that MLlib's multilayer perceptron lacks."""

    hiddenSizes = param(
        "hiddenSizes",
        TypeConverters.toListInt,
        "the widths of the hidden layers; none is linear",
    )
    weightDecay = param(
        "weightDecay", TypeConverters.toFloat, "the L2 penalty on weights and biases"
    )
    dropout = param(
        "dropout",
        TypeConverters.toFloat,
        "the chance that a hidden output is zeroed in training",
    )
    momentum = param(
        "momentum",
        TypeConverters.toFloat,
        "the share of each update that carries over to the next",
    )
    learningRate = param("learningRate", TypeConverters.toFloat, "the step size")
    batchSize = param("batchSize", TypeConverters.toInt, "the rows per update")
    epochs = param(
        "epochs", TypeConverters.toInt, "the number of reshuffled passes over the rows"
    )
    defaults = dict(
        zip(_NETWORK_SETTINGS, astuple(NetworkSettings()), strict=True),
        seed=DEFAULT_SEED,
    )

    def _fit(self, dataset: DataFrame) -> NetworkClassifierModel:
        train_df, feature_cols = with_vector_elements(
            training_rows(dataset), self.getFeaturesCol()
        )
        settings = {"network": NetworkSettings(*map(self.value, _NETWORK_SETTINGS))}
        id_col = self.value("idCol")
        label_col = self.getLabelCol()
        history = train_networks(
            train_df, id_col, feature_cols, label_col, settings, seed=self.getSeed()
        )["network"]
        model = NetworkClassifierModel(
            sizes=history[-1].network.sizes,
            parameters=history[-1].network.parameters,
            trainLosses=[state.train_loss for state in history],
        )
        return self._copyValues(model)


class SelfOrganizingMapModel(Stage, Model, HasFeaturesCol):
    """Adds each row's best matching `unit` with its `grid_x`, `grid_y` and `distance` (null for non-finite input)."""

    grid = param("grid", TypeConverters.toListInt, "the width and the height")
    weights = param(
        "weights", TypeConverters.toListFloat, "the weight vectors in unit order"
    )
    quantizationErrors = param(
        "quantizationErrors",
        TypeConverters.toListFloat,
        "the mean distance after each epoch",
    )
    topographicErrors = param(
        "topographicErrors",
        TypeConverters.toListFloat,
        "the topographic error after each epoch",
    )

    @property
    def codebook(self) -> Codebook:
        """The trained codebook, in the form expected by `operators.som_maps` and `sources.models`."""
        width, height = self.value("grid")
        return Codebook(width, np.reshape(self.value("weights"), (width * height, -1)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assign(
            dataset, self.codebook, vector_to_array(named(self.getFeaturesCol()))
        )


class SelfOrganizingMap(Stage, Estimator, HasFeaturesCol, HasSeed):
    """A rectangular SOM, randomly initialized and trained with the schedule selected by `rule`."""

    grid = param("grid", TypeConverters.toListInt, "the width and the height")
    rule = param(
        "rule", TypeConverters.toString, f"one of: {', '.join(_SOM_SCHEDULES)}"
    )
    epochs = param(
        "epochs", TypeConverters.toInt, "the number of epochs, if not the rule's"
    )
    learningRate = param(
        "learningRate",
        TypeConverters.toFloat,
        "the first epoch's learning rate, if not the rule's",
    )
    radius = param(
        "radius",
        TypeConverters.toFloat,
        "the first epoch's radius in cells, if not the rule's",
    )
    defaults = {"grid": [20, 20], "rule": "online", "seed": DEFAULT_SEED}

    def _fit(self, dataset: DataFrame) -> SelfOrganizingMapModel:
        if self.value("rule") not in _SOM_SCHEDULES:
            raise ValueError(f"The rule must be {self.rule.doc}.")
        overrides = {
            field: self.value(name)
            for name, field in _SOM_PARAM_FIELDS.items()
            if self.isSet(name)
        }
        schedule = replace(_SOM_SCHEDULES[self.value("rule")], **overrides)
        train_df, feature_cols = with_vector_elements(
            training_rows(dataset), self.getFeaturesCol()
        )
        initial = random_codebooks(
            dataset.sparkSession,
            {"map": self.value("grid")},
            len(feature_cols),
            self.getSeed(),
        )
        history = train_maps(train_df, feature_cols, initial, schedule)["map"]
        model = SelfOrganizingMapModel(
            weights=history[-1].codebook.weights.ravel(),
            quantizationErrors=[epoch.errors.quantization_error for epoch in history],
            topographicErrors=[epoch.errors.topographic_error for epoch in history],
        )
        return self._copyValues(model)
