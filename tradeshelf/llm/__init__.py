"""Operators that turn crawled pages, documents and chat logs into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
