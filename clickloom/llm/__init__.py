"""Prepare text for training language models: filter, deduplicate, mix, tokenize, pack and shard it.

Operators take a DataFrame of documents with at least ``doc_id`` (a long) and ``text``. A *word* is a
sequence of characters other than the ASCII space, tab and line breaks. The rest of the library does
not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party packages installed but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
