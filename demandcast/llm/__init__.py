"""Prepare a text corpus for language-model training: filtering, deduplication, mixing and token files.

Document operators read the ``doc_id`` and ``text`` columns by name. Other columns are ignored or, where
whole rows are returned, passed through unchanged regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
