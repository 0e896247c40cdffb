"""Operators that prepare text, web pages and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside their tasks, so it needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
