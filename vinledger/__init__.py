"""Reconcile ERP and web-shop exports on Spark: clean, join, audit, price and segment."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so the package only has to be
# importable on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
