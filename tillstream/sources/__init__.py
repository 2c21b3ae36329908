"""Sources and sinks: tables, topics, the generator and result tables."""
