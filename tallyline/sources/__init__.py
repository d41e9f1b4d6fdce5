"""Readers: stored tables with fixed schemas, and the CSV record scan of raw downloads."""
