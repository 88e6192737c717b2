"""File-stream variants of the loads (Structured Streaming with checkpoints)."""
