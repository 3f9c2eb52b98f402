"""Lakehouse table upkeep and dimensional modelling on Spark.

The package turns raw order-system extracts and a web-shop sales lake into
maintained tables and reporting models, using only DataFrame and Spark SQL
operations:

* ``sources``   reading, registering, loading and exporting tables;
* ``functions`` column expressions (dates, money, hashing, JSON);
* ``operators`` reusable table operators (row changes, history, layout,
  keys, joins, checks, slowly changing dimensions);
* ``plans``     the modelling and reporting jobs built from those operators;
* ``streaming`` the continuously refreshed dashboard aggregate.
"""

__version__ = "0.1.0"
