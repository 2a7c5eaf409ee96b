"""Structured Streaming jobs. Each returns a writer; the caller sets a trigger and starts it."""
