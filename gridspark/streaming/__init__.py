"""Streaming versions of the curated and derived tables."""
