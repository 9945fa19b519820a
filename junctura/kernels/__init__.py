"""Vectorized kernels that run inside Spark tasks, each on its own shuffle partition.

These modules are pickled by value and call only NumPy, Arrow and PySpark, so executors do not need the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
