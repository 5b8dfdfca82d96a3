"""Row-level and window expressions, written as Spark SQL strings for composability and readability."""
