"""tessera: text and record analytics on Spark DataFrames, SQL and Structured Streaming.

The library is a set of plain functions:

* ``tessera.functions`` - Column -> Column expressions (tokenizers, text forms, record parsing).
* ``tessera.operators`` - DataFrame -> DataFrame operators (token tables, counts, top-k, sketches).
* ``tessera.sources``   - readers and writers (text folders, JDBC, message streams).
* ``tessera.streaming`` - Structured Streaming jobs (windowed counts, dedup, upserts).
* ``tessera.plans``     - the named queries over the input tables, each ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (pandas UDFs, mapInPandas bodies) are shipped
# by value, so executors do not need the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
