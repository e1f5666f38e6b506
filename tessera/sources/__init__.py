"""Readers: tables by name from a folder, declared-schema scans, parallel JDBC reads."""

from tessera.sources.tables import SchemaMismatch, checked_scan, read_table

__all__ = ["SchemaMismatch", "checked_scan", "read_table"]
