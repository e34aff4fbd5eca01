"""Structured Streaming jobs: ledger ingest, tick decoding, minute-first trades, forward prices.

Every job reads files as they land in a folder, keeps its progress in a
checkpoint folder, and writes through exactly-once sinks (Spark's file sink or
``foreachBatch`` writes keyed by batch id), so a stop and restart at any point
neither loses nor repeats a row.
"""
