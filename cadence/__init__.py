"""cadence: software-delivery analytics on Spark.

Raw deployment, pull-request and incident records are flattened, cleaned and
merged into keyed tables, correlated by commit and by time window, and
aggregated into the four delivery metrics (deployment frequency, lead time for
changes, change failure rate, time to restore) with their performance tiers,
trends and breakdowns.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune, push down and plan the whole job.
"""

__version__ = "0.1.0"
