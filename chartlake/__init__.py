"""A medallion (bronze/silver/gold) data lake for trending videos on Apache Spark and Parquet."""
