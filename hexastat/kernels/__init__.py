"""NumPy kernels that run inside Spark tasks on bounded-size batches prepared by the operators."""

import sys

from pyspark import cloudpickle

# Serialize the kernels by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
