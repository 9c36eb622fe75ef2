"""roomscope: Spark jobs for short-term rental market data.

The package loads raw listing, calendar, neighborhood and review exports,
cleans them with Spark's built-in expressions, and runs three families of
jobs on top:

* market reports (prices, booked nights, revenue, host concentration),
* TF-IDF keywords for a listing, a neighborhood, or all of them at once,
* alternative-listing recommendations by availability, room type, price,
  distance and shared amenities.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
sees one declarative plan per query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
