"""Operators that turn a text corpus into training data for language models.

Each operator selects only the columns it needs, so extra input columns cannot collide with its
internal ones. Null text is treated as an empty string. Where results are keyed by ``doc_id``, each
id must map to a single text; duplicate rows are allowed, and rows with a null id are dropped.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and Arrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
