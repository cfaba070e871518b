"""Column helpers and small per-record kernels used inside Spark tasks."""
