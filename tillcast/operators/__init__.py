"""DataFrame-to-DataFrame transformations, independent of storage paths and table names."""

from pyspark import cloudpickle

from tillcast import models

# Pickle the solvers by value with their tasks, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(models)
