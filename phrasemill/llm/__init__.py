"""Operators that prepare training data for language models.

Nothing else in the library depends on this package. Its operators take DataFrames with ``doc_id``
and ``text`` columns; ``queries`` applies each of them to a corpus directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
