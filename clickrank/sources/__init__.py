"""Sources and sinks: raw tables, CSV files, stored tables and the stored model."""
