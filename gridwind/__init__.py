"""gridwind: statistical downscaling of gridded wind fields on Apache Spark.

The library lands delivered grid cells as clean tables, validates and pairs
re-interpolated input files with their original targets, attaches static
fields, standardises inputs with training statistics, packs samples into
channel-first frames, scores and trains residual convolutional networks on
executors, and measures and exports the results.

Modules:

- ``sources``: table readers, cell and static ingest, late-delivery merge, grid export.
- ``functions``: column expressions shared by the jobs (grid positions, splits, NaN rules).
- ``operators``: DataFrame -> DataFrame building blocks (pairing, statistics,
  samples, frames, spatial filters, scoring, training, metrics).
- ``plans``: the named end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of ingest, frame assembly,
  statistics and scoring.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside Python tasks (scoring, training)
# travel with the task by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
