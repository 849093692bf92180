"""Jobs over a folder of input tables.

Each job takes a SparkSession and the folder that holds the Parquet tables,
reads what it needs with declared schemas, runs the operators and returns a
DataFrame. Doubles are rounded to six decimals for reporting.
"""
