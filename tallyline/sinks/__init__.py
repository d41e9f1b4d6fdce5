"""Writers: CSV exports per run, stage tables, and relational databases over JDBC."""
