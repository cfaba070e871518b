"""kiln: Spark-native data preparation, model fitting, evaluation and image analytics.

Every job is a function of a SparkSession and the folder that holds the input
tables, returning a DataFrame.  Operators are plain DataFrame -> DataFrame
functions so that Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
