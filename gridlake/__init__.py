"""gridlake: a PySpark engine for studying how temperature drives electricity demand.

The package turns stored weather API responses and hourly grid demand readings into
a curated city-by-day table behind data-quality gates, and answers seasonal,
extreme-day and year-by-year questions over it. Ingest runs, resumable backfills and
run-health reporting are DataFrame jobs too.

Layout:

* ``sources``   - explicit-schema readers and writers (Parquet tables, raw JSON layer,
  curated Parquet layer).
* ``functions`` - column expressions: exact means and rounding, labels, date spines.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - jobs and queries that take ``(spark, root)`` and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (pandas UDFs, stateful stream functions) is sent
# with the task by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
