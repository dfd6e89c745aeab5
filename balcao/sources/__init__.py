"""Data sources and sinks: feeds, the warehouse and the shared scratch directory."""
