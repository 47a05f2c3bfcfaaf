"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- Null text is treated as empty, and words are delimited by ASCII whitespace.
- Rows that share an id count as one document when documents are compared, but each row gets its
  own result. A null id is treated as the largest possible id.
- Extra columns pass through, but are overwritten by result columns of the same name.
- Empty input produces empty output, and texts are read in full regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
