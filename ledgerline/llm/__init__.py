"""Operators for preparing language-model training data, and the queries that apply them."""

import sys

from pyspark import cloudpickle

# Python functions of this package travel to the executors with the job, so it needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
