"""Corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, an
operator returns one row per input row, overwrites columns that share a name with its outputs, and preserves all
others. Empty input produces empty output, and texts are never truncated.
"""

from pyspark import cloudpickle

import pagetide

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(pagetide)
