"""lendspark: credit scoring for borrowers without bank history, on Spark.

Raw client profiles, mobile-money transactions and telecom usage become a
39-feature table; a calibrated boosted-tree model turns features into a
probability of good payment, a 300-900 score, a risk band, a lending decision
and the factors behind it.  Every step is a DataFrame transformation so that
whole portfolios, request folders and streams are scored on a cluster.

Sub-packages:

* ``functions`` -- column expressions (rounding, strict dates, lookups, policy).
* ``sources``   -- declared schemas, table readers and file sinks.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs over a folder of tables, one per query.
* ``streaming`` -- Structured Streaming versions of the online jobs.
"""

__version__ = "0.1.0"
