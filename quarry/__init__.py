"""quarry: Spark-native jobs for retail, web-session, résumé, learning-log, game-log and image data.

Every job is a function of DataFrames (or of a SparkSession and a table folder) that declares
its plan with the DataFrame API and leaves physical planning to Catalyst and adaptive execution.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "models", "streaming"]
