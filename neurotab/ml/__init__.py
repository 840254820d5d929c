"""MLlib stages that wrap the operators, for use with `Pipeline`, `CrossValidator` and built-in MLlib estimators.

The stages read and write vector columns. If the input has a `split_name` column, estimators fit on the training split
only, so a splitter at the start of a pipeline excludes held-out rows from every fit. All stages support ML persistence.
"""

from neurotab.ml.features import (
    PrincipalComponents,
    PrincipalComponentsModel,
    Standardizer,
    StandardizerModel,
)
from neurotab.ml.learners import (
    NetworkClassifier,
    NetworkClassifierModel,
    SelfOrganizingMap,
    SelfOrganizingMapModel,
)
from neurotab.ml.splitters import ExactSplitter, StratifiedSplitter

__all__ = [
    "ExactSplitter",
    "NetworkClassifier",
    "NetworkClassifierModel",
    "PrincipalComponents",
    "PrincipalComponentsModel",
    "SelfOrganizingMap",
    "SelfOrganizingMapModel",
    "Standardizer",
    "StandardizerModel",
    "StratifiedSplitter",
]
