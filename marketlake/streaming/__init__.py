"""Structured Streaming jobs: lake rows to the warehouse, provider responses to a keyed
bar table, latest bar per symbol, and daily bar counts with a lateness bound."""
