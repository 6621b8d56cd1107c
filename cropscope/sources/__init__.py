"""Sources and sinks: declared-schema readers of raw tables and files, and writers."""
