"""Structured Streaming jobs: candles, indicators and news sentiment.

Every job reads its source with a declared schema, keeps its state in a
checkpoint folder (so a stopped job resumes where it left off), and writes
each micro-batch into its own folder of an upsert log; the table is the latest
row per primary key over that log.
"""
