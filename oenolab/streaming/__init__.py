"""Structured Streaming jobs: ingest landed lines, score arrivals, keep running counts.

Every job reads a folder of arriving Parquet files, keeps its progress in a
checkpoint folder and writes through an exactly-once sink, so a stopped job
restarted on the same checkpoint neither loses nor repeats a row.
"""
