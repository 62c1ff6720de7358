"""Readers for landed feeds and typed lookup files."""
