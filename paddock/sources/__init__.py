"""Sources and sinks: declared schemas, file readers and writers, delivery formats."""
