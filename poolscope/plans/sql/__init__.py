"""Reference SQL (DuckDB dialect) stating what the reports return, one file per report."""
