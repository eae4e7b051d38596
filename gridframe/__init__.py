"""Power-grid planning studies on Spark: build grid models, schedules and adequacy reports from case folders."""

import sys

from pyspark import cloudpickle

# Pickle the Python kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
