"""Structured Streaming jobs that keep tables up to date as sales and quotes arrive.

Arbitrarily late data is accepted, so watermarks cannot be used to evict state. State is kept on
disk, in RocksDB or in warehouse tables, and each micro-batch accesses only the state for its own
keys or dates.
"""
