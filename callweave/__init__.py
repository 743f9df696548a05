"""Call, campaign, billing and retrieval analytics for voice-agent platforms, on Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``sources`` handles table and file I/O. ``plans`` and ``streaming`` combine them into runnable jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle Python task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
