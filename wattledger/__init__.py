"""wattledger: Spark-native processing and analytics for energy and data-centre invoices.

The package is organised by the kind of work a job does:

* ``sources``   reading and writing tables, landed documents, notifications and the rate config;
* ``functions`` column expressions shared by many jobs (rounding, text, JSON, numbers, dates);
* ``operators`` DataFrame -> DataFrame transforms: current view, reply cleaning, validation,
  currency conversion, text extraction, reports and dashboard statistics;
* ``plans``     runnable jobs taking ``(spark, data_dir)`` that read the tables and chain operators;
* ``streaming`` Structured Streaming forms of the ingest, cleaning and upsert jobs.
"""

__version__ = "0.1.0"

PIPELINE_VERSION = "3.0"
