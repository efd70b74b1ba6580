"""Operators that turn raw documents, pages and chats into training data for language models.

This package is pickled by value and shipped with the tasks that use it, so executors need only
numpy, pyarrow, xxhash and tokenizers installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
