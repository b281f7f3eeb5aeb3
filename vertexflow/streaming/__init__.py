"""Structured Streaming jobs that keep containers and findings current as input arrives."""
