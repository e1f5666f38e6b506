"""Structured Streaming jobs: continuous upsert, de-duplicated append and hourly counts.

Each job reads files with a declared schema as they arrive, keeps its
progress in a checkpoint under the shared folder, and writes each micro-batch
so that replaying it after a failure gives the same table.
"""
