"""App-store review analytics on Spark: collect, clean, score, theme and warehouse reviews."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with the task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
