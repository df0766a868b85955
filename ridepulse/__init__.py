"""ridepulse: ride-hailing demand analytics on Spark.

Cleans trip records, enriches them with weather, census and boundary data,
builds hourly and daily demand tables per census tract, runs statistical
inference and trains demand models. Every step is a DataFrame transformation
that runs on the whole table.
"""

__all__ = ["config"]

# Ship the library's Python functions (pandas UDF bodies) to executors by value,
# so workers need not have the package installed on their import path.
from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
