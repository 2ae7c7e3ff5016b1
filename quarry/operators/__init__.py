"""Reusable DataFrame operators: joins and division, ranking, aggregation, hierarchies, quality."""
