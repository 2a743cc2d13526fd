"""Output sinks: hourly files, a database table, the quarantine and versioned tables."""
