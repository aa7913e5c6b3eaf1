"""Readers and writers: input tables, API pages, REST pages and dated snapshots."""
