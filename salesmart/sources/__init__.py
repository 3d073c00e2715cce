"""Readers for landed feeds and curated files."""
