"""Serve, stroke, match and player statistics computed from the raw zone."""
