"""Text preprocessing for LLM training: scoring, deduplication, pseudonymization, tokenization and packing.

Operators read the columns listed in their docstrings, such as ``doc_id`` and ``text``. Other columns are ignored
or passed through, regardless of their names. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
