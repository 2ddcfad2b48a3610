"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, a *word* is a
sequence of characters other than ASCII whitespace, null text has no words, and extra columns are passed
through. An input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
