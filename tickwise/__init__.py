"""tickwise: a PySpark market-data warehouse.

Landed responses of a daily-bar service, an FX-rate service and a dividend
listing are triaged, flattened, cleaned and converted between currencies,
then loaded into a star schema of date, ticker and currency dimensions and a
price fact.  Beside the price warehouse live an advertising star (hourly and
daily ad metrics, campaign history) and a tracking-event stream.

Subpackages:

* ``functions``  column expressions (dates, JSON envelopes, hashing, ratios)
* ``sources``    landed tables, response payloads, fetching, listings, JDBC
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      batch jobs and the ``(spark, folder)`` query functions
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
