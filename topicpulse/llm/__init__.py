"""Preparing text for language-model training: filtering, copies, mixing,
token counts, packing, chat formatting and archive audits, all as Spark jobs.

Operators take DataFrames and return DataFrames; ``queries`` applies them to a
folder of tables. Functions that run in Python workers travel with the job, so
the executors need only the third-party packages, not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
