"""cartlens: customer segmentation on grocery order data, as Spark DataFrame jobs.

Stages: typed readers for the five inputs (``sources``), joins, sampling,
profiling and quality checks (``operators``), customer features, the metric
advisor, distances, neighbors and clustering (``operators``), end-to-end
pipelines (``plans``) and incremental versions over streamed order lines
(``streaming``).
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Spark tasks (Arrow-batched NumPy
# steps) travel by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
