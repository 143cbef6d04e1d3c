"""lakeshore: lakehouse data jobs written as PySpark DataFrame, SQL and Structured Streaming plans.

Subpackages:

* ``sources``   -- table loading, file formats, partitioned datasets, catalog helpers.
* ``functions`` -- reusable column expressions (validation, normalization, UTC time math, paths).
* ``operators`` -- generic table operators: merge/update/delete, versions, layout, joins, quantiles.
* ``plans``     -- the jobs themselves, one function of ``(spark, data_dir)`` per report or dataset.
* ``streaming`` -- Structured Streaming versions of the landing, change-feed and event-log jobs.
"""

__all__ = ["session"]
