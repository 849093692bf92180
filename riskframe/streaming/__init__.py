"""Structured Streaming jobs over arriving payment attempts.

Every query reads Parquet files with the declared attempt schema, keeps its
progress in a checkpoint folder and writes idempotently, so a stop and restart
from the checkpoint neither loses nor repeats a row. Sinks written from
``foreachBatch`` key their files by batch id and replace a batch's files when
the batch is replayed.
"""
