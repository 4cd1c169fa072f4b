"""Numerical kernels with no built-in Spark equivalent. Each operates on a bounded block of series."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
