"""Operators that turn raw text, pages, chats and vectors into training data for language models.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
