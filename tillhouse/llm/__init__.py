"""Prepare a text corpus for language-model training: filter, deduplicate, mix, shard and tokenize.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is treated as
empty, and words are split on ASCII whitespace unless an operator specifies otherwise. Output columns replace
input columns of the same name, and all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
