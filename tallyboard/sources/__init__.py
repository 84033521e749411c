"""Sources and sinks: board exports, landed API pages, persistent tables."""
