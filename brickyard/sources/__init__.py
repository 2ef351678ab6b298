"""Readers and writers: raw extracts, delimited files, delivery feeds and warehouse tables."""
