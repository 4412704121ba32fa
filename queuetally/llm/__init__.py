"""Text preprocessing for language-model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they return every input row with result columns added, and handle edge cases consistently:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Empty input produces an empty result with the usual schema.
* Other columns pass through, nulls included. A column with the same name as a result column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
