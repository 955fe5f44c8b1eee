"""Operators that prepare a text corpus for training language models.

Inputs are DataFrames with a bigint ``doc_id`` and a string ``text`` column. Spark handles all
partitioning and shuffling; ``kernels`` contains the vectorized code that runs inside tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
