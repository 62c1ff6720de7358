"""Structured Streaming jobs that end in the same tables as their batch forms."""
