"""Every job and report as a function ``(spark, data_dir) -> DataFrame``, with default settings.

``data_dir`` holds the input tables as ``<table>.parquet`` and is never modified: a job that
changes tables works on copies in a new warehouse under ``spark.checkpoint.dir``. To run a job on
a persistent warehouse or with custom settings, use the command line or :mod:`starstream.plans`.

Queries that can be expressed in plain SQL have a reference implementation in the matching
``*_sql`` module, and the tests compare the two results.
"""

from datetime import datetime

# Last write time of a data directory's serving tables, and the end time of its change log.
STORED_AS_OF = datetime(2026, 3, 3)
LOG_ENDS_AT = datetime(2026, 4, 1)
