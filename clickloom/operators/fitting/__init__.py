"""Fit many logistic regression models of any size in parallel.

``models`` chooses a strategy for each model based on its measured size. A model small enough for one
task is fitted there after a single shuffle. Larger and pooled models use ``sharded``, which partitions
their rows across the cluster. It also partitions their coefficients, unless ``central`` can broadcast
all but the ``rare`` ones. All strategies use the numerical routines in ``solver`` and give the same result.
"""

import sys

from pyspark import cloudpickle

from clickloom.operators.fitting.models import descend, fit_models, try_fit_models
from clickloom.operators.fitting.solver import Variant

# Pickle task code by value so executors need only numpy and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Variant", "descend", "fit_models", "try_fit_models"]
