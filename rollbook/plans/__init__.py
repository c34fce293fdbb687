"""Job definitions, grouped by domain.

A job is a function ``(spark, data_dir, *, options...) -> DataFrame``. Jobs that write data accept an
``output`` directory, which defaults to a new one under the shared directory. Most jobs have an adjacent
``.sql`` file with an independent DuckDB reference query; the tests compare the two results.
"""

# Default value for "now". Jobs never read the system clock, so reruns are deterministic.
NOW = "2024-03-31T00:00:00Z"
