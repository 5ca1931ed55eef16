"""Scans of landed feeds and ingestion of raw JSON documents."""
