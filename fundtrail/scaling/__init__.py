"""Utilities that keep partitions balanced under key skew."""
