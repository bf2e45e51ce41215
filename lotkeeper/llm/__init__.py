"""Corpus preparation for language model training: filtering, deduplication, tokenizing, sharding.

Operators take *documents*, a DataFrame with an integer ``doc_id`` and a ``text`` column. Operators
that add columns preserve the existing ones and overwrite any with the same name. ``queries``
applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
