"""Operators that prepare text corpora for language-model training, and the jobs that apply them to tables.

Each module holds one operator. Scoring runs in Arrow batches inside Spark's
tasks; counts, candidate searches and joins are DataFrame operations.
:mod:`natlens.llm.jobs` applies the operators to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# The functions that tasks run travel with them, so executors need the third-party packages but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
