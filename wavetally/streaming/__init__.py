"""Structured Streaming jobs that keep stored tables up to date as results and revisions arrive.

Results for either wave of a change, or an older revision, may arrive months late and must still be counted. No job
sets a watermark, so ``StreamingAggregateTable`` state grows without bound. On a cluster, use the RocksDB state store.
"""
