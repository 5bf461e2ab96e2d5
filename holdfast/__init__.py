"""Customer analytics for subscription businesses on Spark: churn, revenue, segments and account profiles."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side functions by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
