"""encore: a Spark-native music-store sales warehouse and seller-performance library.

The package has two halves that share the same source tables:

* the warehouse half stages the operational tables, repairs invoice totals,
  generates calendars, loads a star schema with surrogate keys and checks
  its integrity before publishing it;
* the seller-performance half aggregates revenue per employee, derives
  features and revenue classes, and tunes and evaluates classifiers.

Every job is a plain function from DataFrames (or a source folder) to a
DataFrame, written with the DataFrame/SQL and ``pyspark.ml`` APIs so that
Catalyst plans the work and it scales with the data.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
