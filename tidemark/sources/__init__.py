"""Reading and writing: data-folder tables, CSV, JDBC, the change archive
and versioned Parquet tables with atomic version claims."""
