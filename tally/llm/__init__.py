"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames: archive reading and writing, near-duplicate and
substring deduplication, quality and toxicity models, language identification, benchmark
decontamination and source mixing. ``jobs`` applies them to a folder of tables.

The functions that run inside Python workers travel with the tasks, so executors need numpy and
pandas but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
