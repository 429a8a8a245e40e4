"""Models trained on the stored tables, and their evaluation, scoring and explanation jobs."""
