"""Warehouse batch jobs. All jobs that write data are safe to rerun."""
