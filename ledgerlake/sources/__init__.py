"""Landing-table schemas, reads, layouts and the table store."""
