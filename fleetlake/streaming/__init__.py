"""Structured Streaming jobs that update the lake as Parquet files of orders, order lines and changes arrive.

Late data is never dropped, so there are no watermarks and state grows with the number of distinct keys. Seen keys
are stored in RocksDB, backed by a checkpoint next to the dataset, and rows needed by later batches are stored in the
lake. Joins run per micro-batch outside the streaming plan, so adaptive query execution can handle skewed keys.
"""
