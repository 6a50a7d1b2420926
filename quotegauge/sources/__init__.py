"""Data sources and sinks: recorded tables, topics, stores and exports."""
