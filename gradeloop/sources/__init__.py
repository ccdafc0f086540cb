"""Readers and writers. Storage column names and message keys are confined to this package."""
