"""Churn analytics for listening logs on Apache Spark.

Cleans raw logs into events, builds point-in-time features, trains and scores with a random forest,
and uses drift tests to decide when to retrain and replace the model.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
