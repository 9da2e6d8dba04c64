"""Readers for the raw extracts and the clean star built from them."""
