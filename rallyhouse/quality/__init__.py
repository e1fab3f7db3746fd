"""Data quality audits for deliveries, the raw zone, the star schema and the feed."""
