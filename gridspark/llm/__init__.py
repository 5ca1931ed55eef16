"""Operators for preparing text corpora: deduplication, filtering, scoring, formatting and tokenising."""
