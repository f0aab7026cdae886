"""Prepare, validate and forecast monthly price series at scale on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers that run inside tasks by value, so executors do not need this package
# installed. Classes used in tasks must therefore not reference I/O code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
