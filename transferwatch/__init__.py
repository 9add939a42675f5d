"""transferwatch: fraud scoring of person-to-person money transfers on Apache Spark.

The package validates transfer and merchant-payment logs, splits them in time
order, builds 30 features per transfer from history frozen at the start of each
period, trains a gradient-boosted classifier, picks the most precise alert
threshold that keeps a recall floor, reports exact evaluation metrics and scores
new delivery batches.  Every step is a DataFrame transformation, so the same
code runs on a laptop session and on a large cluster.

Layout:

* ``sources``    reading the logs, stored feature tables, model bundles, exports
* ``functions``  column expressions (z-scores, calendar parts, time parsing)
* ``operators``  DataFrame -> DataFrame building blocks (splits, profiles,
                 features, metrics, model)
* ``plans``      end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
