"""DataFrame-to-DataFrame operators: tagging, validation, deduplication, ids, checks, analytics."""
