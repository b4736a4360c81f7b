"""Skew-tolerant DataFrame utilities that keep partitions balanced despite hot keys."""
