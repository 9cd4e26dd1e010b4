"""E-commerce event analytics on Apache Spark: from a JSON topic to marts, reports and models."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so its code ships with each task. Executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
