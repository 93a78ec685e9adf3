"""Reading extracts and delimited files; the table store and its audit trail."""
