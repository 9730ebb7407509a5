"""postpulse: sentiment and trend analytics over short social posts on Spark.

The package is a set of plain ``Column -> Column`` and ``DataFrame -> DataFrame``
functions shared by batch and Structured Streaming jobs:

* ``functions``  column expressions: text cleaners, sentiment labels, time rendering
* ``operators``  DataFrame operators: counts, leaderboards, feed, corpus preparation
* ``sources``    readers and writers: tables, post messages, count envelopes, corpus CSV
* ``streaming``  checkpointed streaming jobs built from the operators
* ``ml``         MLlib feature stages, models and grid search for the sentiment classifier
* ``plans``      whole jobs and named queries over a folder of tables
"""

__version__ = "0.1.0"
