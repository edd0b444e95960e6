"""driftscope: model-monitoring and ML-data operators on Apache Spark.

Operators take and return DataFrames.  Grouping columns (``by``) replace the
per-model loops of a single-machine monitor, so one job covers every model,
segment or time window.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions of this package that run inside tasks (vectorised UDFs,
# mapInPandas bodies) are shipped by value, so executors need no separate
# installation of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
