import sys

from pyspark import cloudpickle

# Pickle by value so Python workers can load test-defined models from any working directory.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
