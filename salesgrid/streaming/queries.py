"""The streaming jobs as queries of ``(spark, data_dir)``.

Each query runs its job over everything that has landed (an
``availableNow`` trigger) into a new folder under the session's shared
folder, with its checkpoint beside it, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgrid.session import scratch_path
