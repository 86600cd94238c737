"""Structured Streaming jobs. Their results do not depend on micro-batch boundaries or restarts."""
