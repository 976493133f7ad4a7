"""Sources and sinks: landed tables, topics, versioned releases and mutable tables."""
