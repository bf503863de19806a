"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators handle edge cases as follows:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
* Text is never truncated, regardless of length.
* Every input row is a separate document, even if its ``doc_id`` is null or duplicated.
* Empty input produces an empty result with the usual schema.
* An output column overwrites an input column of the same name; other columns are ignored.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
