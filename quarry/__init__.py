"""quarry: composable PySpark jobs for ratings, purchases, weather, text, graph,
access-log and housing data.

Every function takes and returns DataFrames (or a SparkSession and paths) and
leaves planning to Catalyst. Only fitting models, writing tables and running
streams are eager.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
