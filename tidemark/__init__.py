"""tidemark: change-data-capture analytics on Spark.

Database change events become up-to-date replicas, a per-key archive of
history, guarded repairs of the replicas from that archive, and a sales
star schema with revenue reports. Every job is a DataFrame plan that Spark
partitions and shuffles; batch and streaming jobs share the same operators.

Packages:

* ``tidemark.sources``   -- tables, CSV, JDBC, change messages, the archive
* ``tidemark.functions`` -- column expressions (dates, JSON envelopes, type checks)
* ``tidemark.operators`` -- DataFrame-to-DataFrame operators
* ``tidemark.plans``     -- jobs that read a data folder and compose operators
* ``tidemark.streaming`` -- Structured Streaming consumers
"""

__version__ = "0.1.0"
