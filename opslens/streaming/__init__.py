"""Publishing and consuming message streams with Structured Streaming and durable checkpoints."""
