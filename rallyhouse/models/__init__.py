"""Rating, graph, matching and machine learning models built on the zone's points."""
