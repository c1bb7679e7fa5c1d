"""Operators that turn a raw text corpus into training data.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
