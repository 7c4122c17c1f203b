"""Training-data operators: search, deduplication, extraction, scoring, mixing, packing and formatting.

Each module holds one operator with its own general interface, and a job that
applies it to a folder of tables. Functions that run inside tasks are shipped
with the job, so executors need only the third-party packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
