"""Long-running services built on Structured Streaming."""
