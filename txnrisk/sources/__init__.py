"""Data sources and sinks: input files, stored tables and the model registry."""
