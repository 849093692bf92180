"""riskframe: payment-fraud feature engineering and analysis on Apache Spark.

From a table of registered users and a table of their card payment attempts the
package profiles, validates and de-duplicates the inputs; computes per-user
behaviour features, rolling time windows, country-mismatch segments and
chi-square tests; fits target encodings on training data and applies them to
new data; and trains, scores and evaluates a gradient-boosted classifier.

Every operator is a function from DataFrames to DataFrames built from Spark SQL
expressions, so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
