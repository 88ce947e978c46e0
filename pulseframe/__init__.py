"""pulseframe: Spark-native operators for multi-lead ECG monitoring data.

The package turns raw sample messages, stored samples, heart-rate rows and
record files into DataFrames, and provides the monitoring, signal and
maintenance jobs that run over them. Every operator is a plain function from
DataFrames to a DataFrame, so jobs compose with ``DataFrame.transform`` and
run unchanged on tables and on micro-batches of streams.

Subpackages:

* ``functions``  column expressions (message validation, time arithmetic, rates)
* ``sources``    readers and writers for tables, topics and record files
* ``operators``  DataFrame-to-DataFrame operators
* ``plans``      named jobs that read the service's tables and return results
* ``streaming``  Structured Streaming jobs (ingest, rates, live views)
"""

__version__ = "0.1.0"
