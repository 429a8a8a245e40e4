"""Column profiling jobs: the data dictionary, and approximate sketches for when exact profiles are too expensive."""
