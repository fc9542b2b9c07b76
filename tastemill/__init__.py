"""Spark jobs for ratings analytics and recommendations on a title catalog.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` reads and
writes them, and ``plans`` and ``streaming`` compose these into batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need numpy and pyarrow but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
