"""Generic distributed operators with no tennis-specific logic."""
