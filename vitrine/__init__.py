"""vitrine: clean raw city tables and publish them incrementally with Spark.

The package is organised the way a publishing job is built:

* ``sources``   – reading source tables and the shared work folder;
* ``functions`` – column expressions (clock, geometry, text);
* ``operators`` – DataFrame transformations (filters, projections, marks,
  cleaning, de-duplication, time-window analytics);
* ``sinks``     – landing rows in date-partitioned parquet targets
  (replace, append, partition overwrite, keyed upsert, checkpoints);
* ``plans``     – end-to-end loads and the publication catalogue;
* ``analytics`` – derived tables computed from the published sources;
* ``streaming`` – Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
