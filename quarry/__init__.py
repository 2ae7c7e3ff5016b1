"""quarry: batch analytics over film catalogues, indicator collections and enrolment records.

Every job is a function from DataFrames (or a table folder) to a DataFrame, built from
Spark's own expressions so Catalyst can prune, push down and fuse the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
