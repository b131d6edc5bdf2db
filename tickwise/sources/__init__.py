"""Sources and sinks: landed tables, response payloads, fetching, listings, JDBC."""
