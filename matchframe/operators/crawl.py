"""State of the crawl: which seasons still lack result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def crawl_backlog(season_links: DataFrame, fetched: DataFrame) -> DataFrame:
    """Per distinct ``season_link``: ``urls`` fetched for it, ``failed_urls`` (no
    fetch of them was accepted), ``last_fetched_at`` and ``state``.

    ``fetched`` has ``url, fetched_at, reason`` of every page, with a null reason
    if it was accepted. A page belongs to the season that its url names up to the
    first question mark. A season is ``missing`` without any page, ``failed``
    with a failed url, else ``done``.
    """
    urls = fetched.groupBy("url").agg(F.max(F.col("reason").isNull()).alias("accepted"), F.max("fetched_at").alias("fetched_at"))
    seasons = urls.groupBy(F.substring_index("url", "?", 1).alias("season_link")).agg(
        F.count(F.lit(1)).alias("urls"), F.count_if(~F.col("accepted")).alias("failed_urls"), F.max("fetched_at").alias("last_fetched_at"))
    known = season_links.select("season_link").distinct().join(seasons, "season_link", "left").fillna(0, ["urls", "failed_urls"])
    state = F.when(F.col("urls") == 0, "missing").when(F.col("failed_urls") > 0, "failed").otherwise("done")
    return known.select("season_link", "urls", "failed_urls", "last_fetched_at", state.alias("state"))
