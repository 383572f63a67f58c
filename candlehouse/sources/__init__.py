"""Readers and writers for input tables, feeds, CSV exports, snapshots and stored tables."""
