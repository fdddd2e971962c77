"""Pluggable text encoders and generators used by the jobs."""
