"""Data sources and sinks: landing files, lake tables and the catalog."""
