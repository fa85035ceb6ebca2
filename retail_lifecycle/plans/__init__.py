"""Composed jobs: the staged pipeline, loading, incremental upkeep, exports and runnable reports."""
