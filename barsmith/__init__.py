"""Spark pipelines for equity market data: a screened security master, multi-cycle bars and supporting jobs."""

import sys

from pyspark import cloudpickle

# Pickle helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
