"""Streaming jobs that incrementally update tables from deliveries and form submissions."""
