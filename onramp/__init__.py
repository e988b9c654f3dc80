"""onramp: activation analytics on Spark.

Measures how soon new users first open the app after signing up. Raw tracker
deliveries (JSON Lines) are split into day-partitioned registration and
app-load tables; per-user first events are paired and rolled up into weekly
cohorts, conversion rates, channel segments, audits and streaming views.

Every operator is a lazy DataFrame-to-DataFrame function built from Spark
built-ins, so Catalyst plans it and the same code runs locally or on a cluster.
"""

__version__ = "0.1.0"
