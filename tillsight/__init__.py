"""tillsight: retail customer analytics on Spark.

From a table of transaction lines the library builds sales reports (by town,
channel, product, coupon, tax and calendar), scores customers on recency,
frequency and spend, names their segments, clusters and profiles them, and
trains, evaluates and batch-applies a segment classifier.  Every operator is a
function from Spark DataFrames to a Spark DataFrame.
"""

__version__ = "0.1.0"
