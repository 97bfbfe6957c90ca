"""tessella: Spark DataFrame jobs for text counting, market baskets, linear
classifiers and grouped rate statistics.

The package is organised by layer:

* ``tessella.functions``  column expressions (tokens, white space, hash keys, dot products)
* ``tessella.sources``    table readers with declared schemas, de-duplication, file sinks
* ``tessella.operators``  DataFrame-in / DataFrame-out operators per family
* ``tessella.plans``      end-to-end jobs bound to a folder of input tables
* ``tessella.streaming``  incremental (Structured Streaming) and idempotent daily-merge jobs
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (the least-squares solve, the perceptron
# pass, the one-pass heavy-hitter summary) are shipped by value, so executors need only
# pyspark, numpy, pandas and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
