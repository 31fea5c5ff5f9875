"""lodestar: DataFrame-in, DataFrame-out analytics on Spark.

Subpackages:

* ``sources``   -- reading the raw tables with declared schemas, and file sinks.
* ``functions`` -- column expressions (calendar rules, text cleaning, hashing).
* ``operators`` -- reusable table operators (profiling, features, windows,
  classifiers, recommenders, series, scoring, text, grids).
* ``plans``     -- end-to-end jobs over the raw tables, one function per job,
  each taking ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` -- incremental versions of jobs whose input keeps arriving.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Spark tasks (mapInPandas kernels, pandas UDFs) are
# shipped by value, so executors need no copy of this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
