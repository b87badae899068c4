"""adtide: a Spark-native marketing-analytics engine.

Landed advertising payloads (search, social and B2B ad platforms) and web
analytics events become one gap-free daily table of spend, clicks,
impressions, conversions and conversion value, kept current by repeatable
batch and streaming upserts, with performance reports, media catalogs and
coverage reports on top.  Every job is a DataFrame plan over whole tables.
"""

__version__ = "0.1.0"
