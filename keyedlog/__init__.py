"""keyedlog: keyed event-log operators and jobs on Spark DataFrames.

The library reads topics (or Parquet copies of them) as DataFrames and
offers the operators a keyed stream-processing application needs: decoding
records, re-keying, tables that keep the latest value per key, counts that
retract when a value changes, running aggregates, time windows, sessions and
stateful streaming jobs whose output survives restarts.

Subpackages:

- ``sources``   readers for record logs, text files and the envelope schema
- ``sinks``     writers, dead-letter routing and idempotent batch output
- ``functions`` column expressions: text, codecs, JSON payload checks
- ``operators`` DataFrame -> DataFrame operators (tables, scans, audits)
- ``plans``     ready-made batch jobs (word count, colour votes, balances, ...)
- ``streaming`` Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run in Python workers (pandas UDFs, state
# functions) are shipped by value, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
