"""Profile, prepare, classify and evaluate large tables on Spark, with fraud scoring as the worked example."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy routines used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
