"""vitrine: a Spark-native analytics engine for scraped marketplace catalogs.

Raw crawl lines are validated, cleaned and deduplicated into listings and
products, published as a star schema, checked for quality, profiled and
turned into dashboard marts -- all as DataFrame jobs planned by Catalyst.
"""

__version__ = "0.1.0"
