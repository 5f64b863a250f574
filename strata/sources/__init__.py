"""Sources and sinks: table scans, CSV feeds, and the layered table store."""
