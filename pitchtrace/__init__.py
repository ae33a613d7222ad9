"""Football tracking data on Spark: ingestion, table maintenance, reports, models and streaming."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so they are serialized with each task. Executors then
# need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
