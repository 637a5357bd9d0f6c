"""Dimension loads driven by snapshot extracts that arrive as files."""
