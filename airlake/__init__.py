"""airlake: air-quality analytics on Spark.

Ingests hourly pollutant readings on a 0.25 degree grid and station feeds,
checks their quality, keeps them in a day-partitioned Parquet lake, loads a
star schema with a PM2.5 air quality index, answers report queries and fits
an hourly AQI forest, all with DataFrames, Structured Streaming and MLlib.
"""

__version__ = "0.1.0"
