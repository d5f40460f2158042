"""tabwright: analytics jobs for business reviews, aircraft tracks, births, film rental
and a people roster, written as Spark DataFrame plans.

Subpackages:

* ``functions`` - column expressions (great-circle distance, JSON field typing, text tests).
* ``sources`` - readers and writers (JSON lines, CSV, JSON arrays, keyed JSON, JDBC, tables).
* ``operators`` - reusable DataFrame operators (ordinals, ordered tracks, statistics,
  table changes).
* ``plans`` - the end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
