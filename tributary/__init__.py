"""Turn raw API payloads, exports and change feeds into typed, queryable tables with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with their task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
