"""Field-sales and distribution analytics on Spark DataFrames."""
