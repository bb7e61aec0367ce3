"""Sources and sinks: table reads, the landing log, ticker snapshot files,
partitioned trade and book writes, catalog registration and SQL access."""
