"""Readers for the landed tables, the archive tiers and chunked array stores."""

from pvcube.sources.tables import read_table

__all__ = ["read_table"]
