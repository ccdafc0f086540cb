"""Spark pipelines that generate LLM answers to questions, score them and filter by quality."""

__version__ = "0.1.0"
