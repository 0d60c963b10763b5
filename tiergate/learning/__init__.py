"""Lightweight ML models trained on the cleaned tables: card prices, review ratings and order volume."""
