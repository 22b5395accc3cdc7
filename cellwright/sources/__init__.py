"""Readers and writers at the edges of the jobs: tables, message streams, the cell store, SQL."""
