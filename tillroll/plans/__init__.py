"""Jobs that write: publish, incremental mart updates, export and the dashboard refresh."""
