"""Landing-table readers, ingestion rules, table storage and JDBC."""
