"""Reading extracts and storing tables."""
