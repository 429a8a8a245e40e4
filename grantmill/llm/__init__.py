"""Operators that prepare a text corpus for training a language model.

They take either a *documents* table with an integer ``doc_id`` and a ``text``, or an *embeddings* table with a
``vec_id`` and an ``embedding``, and follow these conventions:

- Null text is treated as empty. Rows with a null id cannot be referenced and are dropped.
- Other columns are ignored, regardless of their names. Filters pass them through unchanged.
- Empty input produces empty output.
- Text is never truncated. Tasks process blocks of a few megabytes, or a single document if it is larger.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
