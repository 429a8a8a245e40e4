"""Feature tables, audits and risk models for public funding data, built on Spark."""

__version__ = "0.1.0"
