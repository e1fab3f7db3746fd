"""Column expressions for match ids, keys, rally codes and scores."""
