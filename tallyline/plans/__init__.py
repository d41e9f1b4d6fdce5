"""Composed jobs: reports, normalization of downloads, ledger loads, and table-level entry points."""
