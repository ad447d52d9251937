"""How often matches are moved between tasks while the model tables are made."""

import re

from pyspark.sql import functions as F

from matchframe.functions import keys
from matchframe.operators import features, matches
from matchframe.plans import jobs
from matchframe.sources import tables


def _shuffled(spark, df, column: str) -> int:
    """How many shuffles in the plan carry ``column``."""
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return sum(column in carried for carried in re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE))


def test_a_match_is_shuffled_once_for_the_model_table(spark, small_dir):
    release = jobs._release(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with very many players
    try:
        model = features.prepare_model_table(release.clean, release.players)
        assert _shuffled(spark, model, "match_id") == 1
        assert model.exceptAll(release.model).isEmpty()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_the_history_is_shuffled_without_hashes(spark, small_dir):
    scraped = matches.first_scraped(tables.read_raw_matches(spark, small_dir))
    assert "sha2(" not in scraped._jdf.queryExecution().executedPlan().toString()
    assert matches.with_results(scraped).select("match_id").distinct().count() == scraped.count() > 100


def test_packed_keys_are_read_back(spark):
    # Made up: keys, and texts that are none.
    texts = ["00ff" * 16, "00FF", "abc", "m1", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "match_id string")
    packed = rows.select("match_id", keys.packed_key(F.col("match_id")).alias("packed"))
    back = packed.select("match_id", keys.unpacked_key(F.col("packed")).alias("back")).collect()
    assert [row.back for row in back] == texts
