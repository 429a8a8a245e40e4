"""Data quality audits for the source extracts and the manually maintained lookup lists."""
