"""Structured Streaming jobs over the topic.

Every job reads the topic from its earliest offset, runs with a checkpoint per
query, and writes through ``foreachBatch`` into partitions named after the
micro-batch, so a batch that is replayed after a failure overwrites its own
output instead of adding rows twice.
"""
