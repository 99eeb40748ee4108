"""fareline: a Spark-native trip-records pipeline.

Monthly trip files are staged without duplicating them on reruns, kept for one
year (raw), validated and enriched (silver) and summarised (gold). A run ledger
records every pipeline run and decides which month an incremental run loads.
Everything is written with Spark's DataFrame and Structured Streaming APIs.
"""

__version__ = "0.1.0"
