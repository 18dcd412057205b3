"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface; ``jobs`` applies
them to a folder of tables. Shared helpers: ``texts`` (words and hashes of
whole batches of text) and ``bloom`` (fixed-size filters built by Spark).

Conventions that hold for every operator: a null text counts as an empty one,
rows that repeat an id are one document, and columns an operator does not need
are ignored, whatever their names.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job, so executors need no copy
# of it. Broadcast values must then be of types that every worker knows.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
