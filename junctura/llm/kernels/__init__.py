"""Executor-side code for the corpus operators. It is pickled by value, so executors only need its dependencies."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
