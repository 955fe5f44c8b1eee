"""Model training and inference on Spark.

Models with few coefficients use MLlib. Models that grow with the catalog, such as neighbour lists
and word counts, are stored as DataFrames and applied with joins.
"""
