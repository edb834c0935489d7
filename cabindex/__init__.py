"""cabindex: a route index of taxi trips on Spark.

The index holds average trip minutes and amount per weekday, pickup hour,
pickup zone and drop-off zone. Around it the package offers ingest with
reject reasons, storage in Parquet and text layouts, lookups, merges,
streaming maintenance, audits, trip analytics and learned views.

Subpackages:

``functions``  column rules and their SQL-callable forms
``sources``    reading, validating and storing tables
``operators``  DataFrame-to-DataFrame building blocks
``plans``      jobs of ``(spark, data_dir)`` over a folder of stored tables
``streaming``  Structured Streaming jobs with checkpointed progress
"""

__version__ = "0.1.0"
