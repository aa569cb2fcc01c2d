"""tarmac: flight-delay analytics and modelling on Spark.

Loads yearly on-time flight files, cleans and types them, profiles them, builds scaled
features and labels, and trains, cross-validates and scores regression and
classification models of arrival delay. Every step is a DataFrame or Spark ML operation
that runs distributed; results come back as DataFrames the caller can write anywhere.
"""

__version__ = "0.1.0"
