"""Data sources and sinks: the source database, the inbox and the warehouse."""
