"""Structured Streaming jobs over arriving extract files.

Every job reads a folder of raw extract files as a stream with a declared
schema, stages each row with the batch code, and writes through
``foreachBatch`` into a published table.  Progress is checkpointed, and
each sink write records the micro-batch id it applied, so a restarted query
neither loses nor double-applies a batch; the merges are idempotent as
well, so a replayed batch changes nothing.
"""
