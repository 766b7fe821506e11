"""zonemetrics: metrics per country from geotagged map edits, as Spark DataFrame jobs.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators, including the grid-indexed spatial join), ``sources`` and
``sinks`` (tables, export files, shapefiles, CSV reports), ``plans`` (the
jobs, each ``(spark, tables_dir) -> DataFrame``) and ``streaming``
(file-arrival jobs).
"""
