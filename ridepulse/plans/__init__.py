"""Jobs: each takes a SparkSession and the folder holding the raw tables and returns
a DataFrame; some also write their table to the shared warehouse folder."""
