"""Preprocess large numeric tables and train models on Spark: PCA, classifiers and self-organizing maps (SOMs)."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
