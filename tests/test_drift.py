"""Head-to-head drift against a plain count over the model and clean tables."""

from collections import Counter

from matchframe.operators import features
from matchframe.plans import pipeline


def test_drift_comes_from_dropped_matches(spark, small_dir):
    tables = pipeline.model_tables(spark, small_dir)
    model = tables.model.collect()
    ids = {row["player"]: row["player_id"] for row in tables.players.collect()}
    wins = Counter((row["player1_id"], row["player2_id"]) for row in model if row["target"] == 1)
    kept = Counter(tuple(sorted((row["player1_id"], row["player2_id"]))) for row in model)
    played = Counter(tuple(sorted((ids[row["player1"]], ids[row["player2"]]))) for row in tables.clean.collect())
    stored = {(row["player1_id"], row["player2_id"]): row["head_to_head"] for row in model}
    got = features.head_to_head_drift(tables.clean, tables.players, tables.model).collect()
    assert {(row["player1_id"], row["player2_id"]) for row in got} == set(kept)
    for row in got:
        pair = (row["player1_id"], row["player2_id"])
        assert row["stored"] == (stored[pair] if pair in stored else -stored[pair[::-1]])
        assert row["requested"] == wins[pair] - wins[pair[::-1]]
        assert row["dropped_matches"] == played[pair] - kept[pair]
        assert row["drift"] == row["stored"] - row["requested"] and (row["dropped_matches"] or not row["drift"])
