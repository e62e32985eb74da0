"""marketlens: a Spark-native analytics engine for online-marketplace data.

The package turns nine raw marketplace tables (orders, customer records, order
items, payments, reviews, products, sellers, geolocation points and category
translations) into staged models, intermediate models, fact and dimension marts,
business analyses and data-quality reports.  Every step is a function from
DataFrames to a DataFrame built from Spark's own operators, so Catalyst plans the
whole pipeline and the work scales out with the cluster.
"""

__version__ = "0.1.0"
