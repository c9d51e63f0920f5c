"""Text preprocessing for language model training: filtering, deduplication, sanitization, scoring and tokenization.

The operators work on documents: rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, an
operator returns one row per input row, including duplicate rows and null ids, and treats null text as empty. It
preserves all other columns, except those with the same name as a column it adds.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
