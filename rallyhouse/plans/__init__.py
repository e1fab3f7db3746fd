"""Warehouse batch jobs that load source files into the raw zone and build the star schema."""
