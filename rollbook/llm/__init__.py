"""Operators that turn raw documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator reads only the columns it documents. When
it passes other columns through, its output columns overwrite any input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
