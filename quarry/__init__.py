"""quarry: Spark-native jobs for web clickstream warehousing, road-camera traffic
analysis, phone call records, shop recommendations, text search and machine learning.

Every job is a plain function from DataFrames to DataFrames (``quarry.operators``),
plus a thin runner that reads the input tables from a folder (``quarry.plans``) and,
for streams, a Structured Streaming runner (``quarry.streaming``).
"""

__version__ = "0.1.0"
