"""martforge: a Spark-native warehouse builder for nested shop documents.

It turns raw user, product and cart documents (nested structs and lists, dirty
text, mixed-format dates, repeated documents) into a typed star warehouse and a
snowflake warehouse, loads them repeatably with key and reference checks, and
answers revenue, Pareto, profiling and data-quality reports. Everything runs as
Spark DataFrame plans; see README.md for the module map.
"""

__version__ = "0.1.0"
