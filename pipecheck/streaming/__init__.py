"""Structured Streaming jobs over landed sales, the step log and incoming fix attempts."""
