"""Text preprocessing for LLM training: cleaning, deduplication, tokenization and packing.

This subpackage depends on the rest of the library, but not vice versa.
"""
