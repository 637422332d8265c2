"""Operators that turn a raw corpus into training data for language models.

Text operators read the columns ``doc_id`` and ``text`` and handle edge cases consistently:

* Other columns never affect the result, regardless of their names.
* Rows with a null id are dropped. Null text is treated as an empty string.
* Rows with duplicate ids each produce their own output row.
* Empty input produces an empty result with the usual schema.
* Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
