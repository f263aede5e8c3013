"""Spark jobs to prepare, safeguard and evaluate medical and mental-health question/answer data."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Python helpers that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
