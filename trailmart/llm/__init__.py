"""Operators that turn a web corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Each operator selects only the columns it
needs, so other input columns cannot collide with its intermediate columns. Texts of any length are
processed in full, each within a single task. Empty input returns an empty result with the usual
schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
