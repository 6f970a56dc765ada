"""Sinks and incremental writers: streaming appends, micro-batch merges,
idempotent inserts, staged partition replacement and compaction."""

from cinderlake.streaming.sinks import (
    drain_available,
    insert_if_absent,
    micro_batch_sink,
    partitioned_append_sink,
)
from cinderlake.streaming.replace import recover_staged, replace_partitions
from cinderlake.streaming.compaction import compact_table
from cinderlake.streaming.catalog import register_table

__all__ = [
    "compact_table",
    "drain_available",
    "insert_if_absent",
    "micro_batch_sink",
    "partitioned_append_sink",
    "recover_staged",
    "register_table",
    "replace_partitions",
]
