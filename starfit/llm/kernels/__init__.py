"""NumPy kernels that run inside Spark tasks on size-bounded Arrow batches."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
