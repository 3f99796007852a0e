"""Mine the request logs of an API gateway with Spark: counters, statistics and anomaly models."""

import sys

from pyspark import cloudpickle

# Pickle the few numpy helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
