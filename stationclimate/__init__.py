"""Weather-station analytics on Spark.

The package turns raw airport-style weather reports and a station file into
clean observation tables, then answers three kinds of questions over them:

* climate history of a station chosen by name or by the nearest position
  (daily extremes, quarterly means, monthly extremes, wind roses);
* what every station reported at one instant (map markers, heat points);
* which stations share a climate over a period (k-means on eight statistics).

Every operator is a function from DataFrames to DataFrames built on
``pyspark.sql.functions``; nothing runs row by row in Python.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
