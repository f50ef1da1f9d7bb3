"""salesframe: retail order-line analytics as Spark DataFrame jobs.

The package cleans a raw order-line extract, gates it on data-quality checks,
publishes it as Parquet, catalog and JDBC tables, and computes sales marts,
growth and ranking reports, dashboard slices, statistics, models and product
similarity search.  Every operator takes and returns lazy DataFrames so that
Catalyst plans the whole query; the few steps that must leave the JVM run on
executors over Arrow batches.
"""

import sys

from pyspark import cloudpickle

from salesframe.session import get_session, work_dir

# Functions of this package that run on executors (pandas UDFs, mapInPandas
# and grouped pandas steps) are shipped by value, so workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["get_session", "work_dir"]
