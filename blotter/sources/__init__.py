"""I/O for reading inputs, materializing intermediate results and publishing tables."""
