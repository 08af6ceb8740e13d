"""Spark jobs that turn coded household questionnaires into child-growth tables, reports and risk models."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
