"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, unless its
docstring specifies other columns. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Every row is a separate document, even if the row or its id is a duplicate. When ids are
  compared, nulls sort last.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result, regardless of their names. Functions named ``drop_*``
  pass them through unchanged; the others omit them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
