"""Operators for preparing language model training data from a table of documents.

Operators read the ``doc_id`` and ``text`` columns, and some also read ``lang`` and ``source``.
All other columns are ignored, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
