"""Prepare text corpora for LLM training: extraction, filtering, deduplication and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value in task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
