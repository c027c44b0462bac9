"""PySpark pipelines that turn daily card exports into clean, typed and searchable tables.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` and
``sinks`` the readers and writers, ``plans`` the batch jobs and ``streaming`` the streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run in Python workers are serialized with their
# tasks and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
