"""Storage for results: per-run scratch space and persistent table stores."""
