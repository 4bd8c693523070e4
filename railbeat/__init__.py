"""Headway analytics for live transit departure feeds, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
