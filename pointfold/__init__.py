"""K-means clustering and distance scoring for large tables of points, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need numpy and pyarrow installed, but not pointfold itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
