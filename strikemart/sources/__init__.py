"""Sources and sinks: table readers, the landing folder, CSV files and table writers."""
