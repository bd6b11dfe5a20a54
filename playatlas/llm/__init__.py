"""Operators that turn a raw text corpus into training data for language models.

The input is *documents*, a DataFrame with an integer ``doc_id`` and a ``text`` column. In all operators, null text is
treated as empty, a *word* is a run of characters other than ASCII whitespace, and empty input produces empty output.
Operators read only the columns they name, so extra columns never cause name collisions. Texts are always processed
in full: task memory is proportional to the longest text, plus a fixed overhead.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
