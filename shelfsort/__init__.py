"""shelfsort: classify product records into product groups with Spark.

The package reads product feeds, keeps one current row per article, cleans and
tokenises the free-text fields, builds term and hashed features, trains
Naive Bayes and Logistic Regression models, evaluates them and scores requests
in batch or as a Structured Streaming job.  Every step is a DataFrame, SQL or
Spark ML operation; functions take DataFrames (or paths) and return
DataFrames, and never create a session of their own.
"""

__all__ = ["schema"]
