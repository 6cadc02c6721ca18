"""Individual steps of the daily pipeline, each runnable in isolation to trace a value from payload to dashboard."""
