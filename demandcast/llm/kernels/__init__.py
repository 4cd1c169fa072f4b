"""Kernels that run inside Spark tasks, each on a bounded batch of rows."""
