"""Ingestion of delivered JSON Lines files into raw tables, and pre-load validation."""
