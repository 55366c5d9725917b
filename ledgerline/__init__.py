"""ledgerline: card-transaction ingestion, warehouse and reports on Apache Spark.

Start from ``ledgerline.jobs`` (one function per table or report, each taking
a Spark session and the folder of raw tables), ``ledgerline.plans.build``
(the nightly build) and ``ledgerline.streaming.consumer`` (the topic
consumers).
"""

__version__ = "0.1.0"
