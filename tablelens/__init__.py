"""tablelens: descriptive analytics, data-quality audits and classification on Spark DataFrames.

Every public function takes and returns ``pyspark.sql.DataFrame`` objects, so the
work is planned by Catalyst and runs on the cluster.  Sub-packages:

* ``sources``    reading the project tables, landed delimited files and exports
* ``functions``  column expressions: p-values, sentinels, NaN handling
* ``operators``  reusable DataFrame operators (ranking, audits, tests, quantiles)
* ``models``     model settings, training, scoring and evaluation
* ``plans``      the end-to-end jobs, one function per job
* ``streaming``  Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
