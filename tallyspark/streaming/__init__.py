"""Structured Streaming jobs that keep results current as rows arrive.

Running totals live in Spark's state store (checkpointed with the query); a
``foreachBatch`` sink publishes each micro-batch as a new snapshot version
named by the batch id; a batch replayed after a crash finds the version it
completed and reuses it, and readers only see complete versions.
"""
