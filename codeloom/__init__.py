"""Code property graphs of Python repositories, built, published and queried with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers used in Python tasks by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
