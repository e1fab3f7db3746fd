"""Counts and rates over rally codes: the season report, drill-downs and layout comparisons."""
