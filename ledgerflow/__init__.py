"""ledgerflow: Spark jobs for keyed-log ETL, typed ledgers and option-volume screening.

Every job is a plain ``DataFrame -> DataFrame`` plan built from Spark SQL
expressions, joins, windows and aggregates, so Catalyst can prune columns,
push filters into the Parquet scans and pick join strategies at run time.
Stream jobs use Structured Streaming with checkpointed state and idempotent
per-batch sinks.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions the jobs run on executors (the merchant lookup and the
# stream state function) are shipped by value, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
