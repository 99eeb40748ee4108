"""Parquet-backed layer tables: staging, raw, silver, rejected, gold, ledger."""

from fareline.tables.store import LAYERS, TripStore, scratch_root

__all__ = ["LAYERS", "TripStore", "scratch_root"]
