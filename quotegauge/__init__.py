"""Bid-ask spread analytics on Spark: from a quote feed, through a topic, to a time-series store."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so this package
# doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
