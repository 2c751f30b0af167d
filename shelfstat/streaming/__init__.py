"""Structured Streaming jobs that keep sales tables current as deliveries arrive.

Every job reads an append-only stream of Parquet files, keeps its progress in a
checkpoint folder and makes each micro-batch's effect idempotent, so a restart
after a stop (or a lost executor mid-batch) resumes without loss or double rows.
"""
