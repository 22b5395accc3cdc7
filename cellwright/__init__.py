"""cellwright: event and sensor stream ingest on Spark.

Delimited behaviour messages and JSON sensor envelopes are validated, routed into
wide-column cell tables and tracked for completeness; stored behaviour feeds an
implicit-feedback recommender. Everything is a DataFrame plan: the same
functions serve batch tables and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
