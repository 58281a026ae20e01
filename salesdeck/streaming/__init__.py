"""Structured Streaming versions of the incremental jobs.

Each stream reads a table folder as a file stream, keeps its progress in a
checkpoint folder, and writes every micro-batch idempotently: outputs are
partitioned by ``batch_id`` and a micro-batch replaces only its own
partition, so a replay after a restart rewrites the same rows instead of
adding them again.  Replayed copies of a key are removed by streaming
de-duplication, whose state lives in the checkpoint (the RocksDB state store
provider keeps large key sets on local disk).
"""
