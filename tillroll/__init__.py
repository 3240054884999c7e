"""Retail analytics on PySpark.

``sources`` reads and writes tables and files, ``functions`` provides column expressions, ``operators`` provides
domain-agnostic DataFrame algorithms, and ``plans`` and ``streaming`` compose them into jobs.
"""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
