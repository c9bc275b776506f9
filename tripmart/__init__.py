"""tripmart: a PySpark analytics library for taxi trip records.

It lands raw trips in an audited bronze table, cleans them into silver with
derived time, distance and fare features, publishes gold aggregates and a
partitioned fact table, profiles fare distributions, and trains and applies a
three-class fare-band classifier.  Every step is a DataFrame transformation
that Spark plans and distributes; nothing is collected to the driver except
model parameters, cut points and metrics.

Layout:

* ``functions``  - Column expressions (features, quality rules, keyed draws).
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``sources``    - declared input schemas, readers, table store and loaders.
* ``plans``      - jobs of ``(spark, data_dir)`` that read the landing tables,
  write the layers and return a result DataFrame.
* ``streaming``  - Structured Streaming versions of the refresh jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
