"""NumPy and Arrow kernels that run inside Spark tasks on bounded-size chunks supplied by the operators."""
