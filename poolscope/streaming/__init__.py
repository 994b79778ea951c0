"""Structured Streaming jobs: incremental ingest, streaming state and the daily TVL upsert.

Every job reads its source table as a stream of files, keeps its progress in
a checkpoint folder and can be stopped and restarted at any point without
losing or double counting rows.
"""
