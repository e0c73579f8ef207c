"""Structured Streaming jobs: the task-queue worker, its dead-letter table and live answers, and
the streaming load of JSON export elements. Every job uses ``foreachBatch`` with batch-stamped
writes and a checkpoint, so a restarted query replays a batch without duplicating its effect."""
