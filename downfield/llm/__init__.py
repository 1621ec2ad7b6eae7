"""Operators that turn a raw text corpus into training data: format, filter, deduplicate, score and mix.

Functions of this package run inside Python tasks. They are pickled by value, so the
workers of a cluster need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
