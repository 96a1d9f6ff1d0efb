"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
the tables of a data folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so that it need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
