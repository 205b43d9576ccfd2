"""Operators that turn a raw text corpus into training data for language models.

All operators read a document table with an integer ``doc_id`` and a ``text``, under these rules:

* Null text is treated as empty. Texts are processed whole; task memory is bounded by a few
  megabytes of text or by the longest document, whichever is larger.
* Every input row produces one output row, even if its id is null or duplicated. Where order
  matters, null ids sort last.
* Other columns are ignored regardless of their names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
