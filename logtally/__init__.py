"""logtally: log analytics and alarm metrics on Spark.

Raw log-bus records (one JSON envelope per record) are decoded with a declared
schema, counted in event-time windows, enriched with IP locations and merged
into keyed result tables.  Every job is a DataFrame transformation that runs
the same way over a bounded table and over a Structured Streaming source.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# The few Python helpers (pandas UDFs, a table function) are shipped to the
# executors by value, so a cluster runs them without installing the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
