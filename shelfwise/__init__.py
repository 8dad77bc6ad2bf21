"""Ratings analytics and book recommendation as PySpark jobs.

``functions`` holds column expressions, ``operators`` holds DataFrame transformations, ``sources``
reads and writes tables, ``streaming`` updates tables incrementally, and ``plans`` composes them
into jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
