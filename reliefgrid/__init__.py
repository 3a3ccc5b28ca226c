"""Consolidate relief-delivery spreadsheets into standard reports and a data lake with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
