"""tallyline: a Spark-native engine for consolidating bank and card downloads into one ledger.

The package turns raw CSV downloads (stored as lines) into signed canonical transactions,
loads them incrementally into a stored ledger without counting overlapping downloads twice,
tags every transaction with ordered text rules and produces yearly reports. Every job is a
DataFrame plan built from Spark's own functions, so it runs unchanged from a laptop to a cluster.
"""

__all__ = ["schemas", "session"]
