"""kinfold: family-history analytics on Spark.

Turns genealogy exports (level-numbered text lines) into people, families,
events and citations; standardises dates and places; walks the kinship graph;
links transcribed documents and DNA matches to people; and scores, ranks and
tracks research work.  Every operator is a function from DataFrames to a
DataFrame that handles many trees in one job.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
