"""Feature engineering and model evaluation for credit and fraud risk, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the NumPy helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
