"""Jobs: loads, mart refreshes, the report, export and import, and the month-end run."""
