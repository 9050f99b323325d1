"""Hiring-postings analytics on Spark: staging, masters, summaries, searches, loads and streams.

Functions of this package that run Python inside Spark tasks (pandas UDFs,
grouped-state functions) are pickled by value, so executors need no
installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
