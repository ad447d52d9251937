"""matchframe: tennis match analytics as Spark DataFrame jobs.

Result pages become a deduplicated match history, the history is cleaned and
encoded into player and matchup features, every player's statistics are
aggregated, a random forest scores matchups in bulk, and the API request log is
validated, rate-limited and summarised -- all as DataFrame, Structured
Streaming and MLlib jobs that partition their work across a cluster.
"""

__version__ = "0.2.0"
