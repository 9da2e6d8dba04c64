"""Structured Streaming jobs fed by order header versions."""
