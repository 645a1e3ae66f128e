"""pitwall: motorsport timing and results analytics on Apache Spark.

Every public operator is a ``DataFrame -> DataFrame`` transformation built from
native Spark expressions, so Catalyst can prune columns, push filters into the
Parquet scan and plan shuffles once for the whole job.  Jobs in ``pitwall.plans``
bind those operators to the racing tables; ``pitwall.streaming`` runs the same
logic incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
