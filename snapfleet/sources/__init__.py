"""Sources and sinks: the fleet's tables, repositories, file systems and JSON manifests."""
