"""salesmart: a Spark-native sales warehouse and analytics library.

Turns an online shop's raw extracts (customers, products, order headers and
order lines) into a four-table star schema with exact money arithmetic, dense
surrogate keys and spend-based customer segments, and answers the dashboard
and customer-analytics questions over it.

Layout:

* ``sources``   - declared schemas, validated reads, CSV and JDBC connectors
* ``functions`` - column expressions (money, calendar, text keys, segments)
* ``operators`` - reusable DataFrame operators (dense keys, integrity checks,
                  sketches, connected components)
* ``plans``     - table builders and jobs: warehouse, metrics, analytics,
                  data quality, refresh and incremental loads
* ``streaming`` - Structured Streaming jobs over arriving extract files
"""

__version__ = "0.1.0"
