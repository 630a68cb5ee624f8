"""Python kernels that run on executors, over Arrow batches that Spark has partitioned."""

import sys

from pyspark import cloudpickle

# Serialize this code with each task so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
