"""Sources: table scans, staging views, seeds, the catalog inventory and sinks."""
