"""Prepare a text corpus for LLM training: filtering, deduplication, tokenization and data layout.

Nothing else in the library imports this subpackage. Its operators take DataFrames of documents
with at least an integer `doc_id` column and a `text` column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
