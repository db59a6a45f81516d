"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or messages) and,
at its end, the report that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Tasks get these functions' code itself, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
