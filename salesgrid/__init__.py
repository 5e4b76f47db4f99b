"""salesgrid: weekly retail sales reporting on Spark.

The library turns a star of point-of-sale lines, product, store and calendar
tables into weekly units and net sales per product and store segment, with
explicit zeros for weeks without sales, and publishes the result as nested,
partitioned JSON. Every step is a function from DataFrames to a DataFrame built
from Spark built-ins, so Catalyst sees one lazy plan per job.

Packages:

- ``sources``: typed table loading, CSV scans, store export parsing, JSON sinks.
- ``functions``: column expressions (measure parsing, text cleaning, keys).
- ``operators``: reusable DataFrame operators (weeks, star joins, gap fill,
  series windows, ranking, sketches, data quality checks, learning).
- ``plans``: the named queries, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming and incremental jobs.
"""

__version__ = "0.1.0"
