"""Readers for the warehouse tables under their declared schemas."""

from clinicflow.sources.tables import SchemaMismatch, load_table, read_declared

__all__ = ["SchemaMismatch", "load_table", "read_declared"]
