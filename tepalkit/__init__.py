"""Supervised classification of tabular data on Spark: prepare, tune, evaluate, deploy and monitor."""

import sys

from pyspark import cloudpickle

from tepalkit.errors import InputError
from tepalkit.task import FLOWERS, MEASUREMENTS, Task

__all__ = ["FLOWERS", "MEASUREMENTS", "InputError", "Task"]

# Pickle the few functions that run on Python workers by value, so this package does not
# need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
