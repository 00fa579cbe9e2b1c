"""wordmill: word-frequency analytics over large text collections on Spark.

Functions here build DataFrames; Spark plans and runs them.  The few pieces
of Python that run inside tasks (gzip inflation, directory walking) are sent
to executors by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
