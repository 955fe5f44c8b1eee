"""Vectorized array kernels that process bounded-size batches within a single task."""
