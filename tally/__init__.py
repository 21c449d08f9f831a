"""tally: counting and ranking jobs over tables, text, graphs and post streams on Spark.

Every job is a DataFrame transformation built from Spark's own expressions, so
the same function serves a batch read and a Structured Streaming read.  Table
jobs live in :mod:`tally.plans`, stream jobs in :mod:`tally.streaming`, the
reusable building blocks in :mod:`tally.operators` and :mod:`tally.functions`,
and readers and writers in :mod:`tally.sources`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside Python workers (Arrow UDFs and
# mapInPandas/applyInPandas bodies) are shipped by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
