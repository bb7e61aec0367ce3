"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame.
:mod:`tickframe.llm.jobs` applies them to stored tables.

Functions that run in tasks are sent to the executors by value, so the library
needs to be installed only where the session is created.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
