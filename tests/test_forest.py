"""The matchup forest on a planted signal: it learns, explains itself, names one
of the two players and answers requests, always from its saved parts."""

import datetime
import random

import numpy as np
import pytest
from matchframe.operators import requests
from matchframe.plans import jobs
from matchframe.schemas import MODEL_ROWS
from matchframe.sources.staging import stage


def _planted(spark, n=3000, seed=7):
    """Model rows made up for the test: player 1 wins when their total is higher, plus noise."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rnd.randint(1, 60), rnd.randint(1, 60)
        wa, wb = rnd.randint(0, 100), rnd.randint(0, 100)
        target = 1 if wa + rnd.gauss(0, 10) > wb else 0
        rows.append((i, f"m{i}", a, b, target, wa, wb, rnd.randint(-3, 3), rnd.randint(1, 3), 0))
    return spark.createDataFrame(rows, MODEL_ROWS)


# Request bodies made up for the test, each with the status and text it gets; None stands for a predicted winner.
BODIES = [
    ('{"player1": "P1 A.", "player2": " p2 a.", "court_surface": "Clay"}', 200, None),
    ('{"player1": "P9 A.", "player2": "P9 A.", "court_surface": "Grass"}', 200, "Predicted Winner: P9 A."),
    ('{"player1": "Who?", "player2": "Nobody", "court_surface": "Mud"}', 400, "Who?"),
    ('{"player1": "P1 A.", "player2": "Nobody", "court_surface": "Mud"}', 400, "Nobody"),
    ('{"player1": "P1 A.", "player2": "P2 A.", "court_surface": "Mud"}', 400, "Mud"),
    ('{"player1": "P1 A.", "player2": 2, "court_surface": "Clay"}', 422, None),
    ('{"player1": "P1 A."', 422, None),
    (None, 422, None),
]


def test_players_as_the_web_app_loads_them(spark, small_dir):
    players = jobs._release(spark, small_dir).players.collect()
    got = sorted(map(tuple, jobs.read_model_tables(spark, small_dir).select("player_id", "player", "total_wins", "search_name").collect()))
    assert got == sorted((row["player_id"], row["player"].strip(), row["total_wins"], row["player"].strip().lower()) for row in players)
