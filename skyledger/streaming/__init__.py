"""Structured Streaming jobs that keep tables up to date as responses and readings land.

These jobs accept arbitrarily late data, so none uses a watermark. State is stored in RocksDB or in
partitioned tables, never on the heap. Every micro-batch is applied idempotently, so a job can resume
from its checkpoint after any interruption.
"""
