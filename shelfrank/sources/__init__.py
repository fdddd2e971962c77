"""Read, validate and write tables, reports and models."""
