"""Data sources and sinks: landing files, topics and data lake tables."""
