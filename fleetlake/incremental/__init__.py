"""Incremental updates to the lake from new orders and the change log, without a full reload."""
