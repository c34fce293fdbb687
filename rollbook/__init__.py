"""Spark jobs for inventories, logs, metrics and change streams.

``functions`` build column expressions, ``operators`` transform DataFrames, ``sources`` read and write data,
``streaming`` updates tables incrementally, and ``plans`` composes these into jobs.
"""

__version__ = "0.1.0"
