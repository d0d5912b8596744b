"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this subpackage. See ``README.md`` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the per-batch helpers by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
