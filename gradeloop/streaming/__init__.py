"""Structured Streaming stages, the loop that connects them, and the jobs that run them."""
