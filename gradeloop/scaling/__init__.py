"""Generic utilities that keep partitions balanced regardless of table size and data skew."""
