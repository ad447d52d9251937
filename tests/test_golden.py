"""Worked examples: small hand-built tables with known answers."""

import datetime

from pyspark.sql import functions as F

from matchframe.operators import clean as clean_ops
from matchframe.operators import features, limiters, matches, requests
from matchframe.schemas import API_REQUESTS, CLEAN_MATCHES, RAW_MATCHES, SURFACE_LOOKUP


def _clean_rows(spark, rows):
    """rows: (seq, player1, player2, target, surface)."""
    data = []
    for seq, p1, p2, target, surface in rows:
        winner, loser = (p1, p2) if target == 1 else (p2, p1)
        data.append((f"m{seq}", seq, "ATP X 2020 Results", "2020-01.01. 12:00", p1, "Spain", p2, "Spain",
                     winner, loser, 2020, "X", surface))
    return spark.createDataFrame(data, CLEAN_MATCHES)


# Players, titles, dates and request times below are made up for the tests.
GOLDEN = [
    (1, "Alba A.", "Berg B.", 1, "Hard Court"),
    (2, "Alba A.", "Berg B.", 1, "Clay"),
    (3, "Berg B.", "Alba A.", 0, "Clay"),
    (4, "Cruz C.", "Alba A.", 1, "Grass"),
    (5, "Alba A.", "Cruz C.", 0, "Hard Court"),
    (6, "Berg B.", "Dahl D.", 1, "Grass"),
    (7, "Berg B.", "Alba A.", 1, None),
    (8, "Eng E.", "Cruz C.", 1, None),
    (9, "Alba A.", "Berg B.", 1, "Clay"),
]


def test_request_time_head_to_head_skips_dropped_rows(spark):
    clean = _clean_rows(spark, GOLDEN)
    players = features.player_index(clean)
    model = features.prepare_model_table(clean, players)
    parsed = spark.createDataFrame(
        [(1, "predict_winner", "alba a.", " Berg B. ", "Clay", True)],
        "request_id long, endpoint string, player1 string, player2 string, court_surface string, valid boolean")
    row = requests.head_to_head_pair(parsed, players, model).first()
    assert (row.player1_id, row.player2_id, row.head_to_head, row.meetings) == (1, 2, 3, 4)


def test_head_to_head_is_antisymmetric_and_wins_sum_to_rows(spark, small_dir):
    from matchframe.plans import pipeline
    mt = pipeline.model_tables(spark, small_dir)
    h2h = features.head_to_head_feature(mt.clean)
    joined = mt.clean.join(h2h, "match_id")
    pairs = (joined.groupBy("player1", "player2").agg(F.first("head_to_head").alias("h"))
             .alias("a").join(joined.groupBy("player1", "player2").agg(F.first("head_to_head").alias("h")).alias("b"),
                              (F.col("a.player1") == F.col("b.player2")) & (F.col("a.player2") == F.col("b.player1"))))
    assert pairs.filter(F.col("a.h") != -F.col("b.h")).count() == 0
    assert mt.players.agg(F.sum("total_wins")).first()[0] == mt.clean.count()
    ids = sorted(r.player_id for r in mt.players.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_results_survive_repartitioning(spark, small_dir):
    from matchframe.sources import tables
    raw = tables.read_raw_matches(spark, small_dir)
    lookup = tables.read_surface_lookup(spark, small_dir)
    a = sorted(map(tuple, clean_ops.clean_matches(matches.build_match_history(raw), lookup).collect()))
    b = sorted(map(tuple, clean_ops.clean_matches(matches.build_match_history(raw.repartition(5).sortWithinPartitions(F.rand(3))),
                                                  lookup).collect()))
    assert a == b


def _raw(spark, rows):
    full = []
    for i, (title, mid, date, p1, p2, s1, s2) in enumerate(rows, start=1):
        full.append((i, title, mid, date, p1, "World", p2, None, s1, s2))
    return spark.createDataFrame(full, RAW_MATCHES)


def test_cleaning_worked_examples(spark):
    raw = _raw(spark, [
        ("ATP Miami 2023 Results", "g_2_a1", "28.03. 19:30", "Alba A.", "Berg B.", "2", "1"),
        ("ATP Miami Results", "g_2_a2", "28.03. 19:30", "Alba A.", "Berg B.", "2", "1"),
        ("ATP Rome 2009 Results", "g_2_a3", "28.03. 19:30", "Alba A.", "Berg B.", "2", "1"),
        ("ATP Rome 2010 Results", "g_2_a4", "28.03. 19:30", "Alba A.", "Berg B.", "2", "1"),
        ("ATP Cup 2020 Results", "g_2_a5", "28.03. 19:30", "Alba A.", "Berg B.", "1", "1"),
        ("ATP Doha 2012 Results", "g_2_a6", "28.03. 19:30", "Alba A.", "Berg B.", " 2", "0"),
        ("ATP Doha II 2012 Results", "g_2_a7", "28.03. 19:30", "Alba A.", "Berg B.", "2", "0"),
        ("ATP Miami 2023 Results", "g_2_a8", "28.03. 19:30", "Alba A.", "Berg B.", "-", "1"),
        ("ATP Miami 2023 Results", "g_2_a1", "28.03. 19:30", "Alba A.", "Berg B.", "0", "2"),
    ])
    lookup = spark.createDataFrame([("Miami", "Hard Court"), ("Rome", "Clay"), ("Doha", "Hard Court"),
                                    ("Doha II", "Grass"), ("Cup", None)], SURFACE_LOOKUP)
    history = matches.build_match_history(raw)
    assert history.count() == 7  # the '-' score is rejected, the repeat of g_2_a1 is dropped
    cleaned = {r.source: r for r in clean_ops.clean_matches(history, lookup)
               .join(history.select("match_id", F.col("seq").alias("source")), "match_id").collect()}
    assert set(cleaned) == {1, 4, 5, 6, 7}
    first = cleaned[1]
    assert (first.match_date, first.event_name, first.court_surface, first.winner,
            first.player1_country) == ("2023-28.03. 19:30", "Miami", "Hard Court", "Alba A.", "Russia")
    assert cleaned[5].winner == "Berg B." and cleaned[5].event_name == "Cup" and cleaned[5].court_surface is None
    assert cleaned[6].event_name == "Doha" and cleaned[7].event_name == "Doha II"
    key = history.filter(F.col("seq") == 1).first().match_id
    assert key == "016e6651d058325c70dace17130646bec378ef85a0c11561932e81dba87c7cf7"


def test_name_rules(spark):
    names = ["alba ann", "de CRUZ carl", "Berg-Dahl J-L.", "alba ", "alba", "O'Dahl D.", "Björk B."]
    parsed = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "request_id long, player string") \
        .withColumn("player1", F.lit(None).cast("string")).withColumn("player2", F.lit(None).cast("string"))
    valid = {r.name: r.valid for r in requests.validate_player_names(parsed).collect()}
    assert valid == {"alba ann": True, "de CRUZ carl": True, "Berg-Dahl J-L.": True, "alba ": True,
                     "alba": False, "O'Dahl D.": False, "Björk B.": False}
    formatted = {r.request_id: r.formatted for r in requests.format_player_names(parsed).collect()}
    assert formatted[0] == "Alba A." and formatted[1] == "De Cruz C." and formatted[2] == "Berg-dahl J."
    assert formatted[3] == "A."


def _requests_at(spark, times_ms):
    base = datetime.datetime(2026, 1, 1)
    rows = [(i + 1, base + datetime.timedelta(milliseconds=t), "192.0.2.1", "b1", "POST", "/predict_winner",
             200, 5, "ua", "{}") for i, t in enumerate(times_ms)]
    return spark.createDataFrame(rows, API_REQUESTS)


def _pattern(df):
    return "".join("A" if r.admitted else "R" for r in df.orderBy("request_id").collect())


def test_limiter_worked_examples(spark):
    cases = [
        ([i * 1000 for i in range(13)], "AAAAAAAAAAARR", "AAAAAAAAAARRR"),
        ([i * 30000 for i in range(15)], "AAAAAAAAAAARRAA", "AAAAAAAAAAAAAAA"),
        ([0] * 11 + [59999, 60000, 60001], "AAAAAAAAAAARRA", "AAAAAAAAAARRAA"),
    ]
    for times, counter, sliding in cases:
        api = _requests_at(spark, times)
        assert _pattern(limiters.admit_ttl_counter(api)) == counter
        assert _pattern(limiters.admit_sliding_log(api)) == sliding


def test_limiter_sessions_split_bursts(spark):
    # Bursts of 13 requests separated by two minutes: every burst starts fresh.
    times = [b * 120_000 + i * 100 for b in range(4) for i in range(13)]
    api = _requests_at(spark, times)
    assert _pattern(limiters.admit_ttl_counter(api)) == "AAAAAAAAAAARR" * 4
    sessions = limiters.with_sessions(limiters.ttl_requests(api)).select("s_t", "s_id").distinct().count()
    assert sessions == 4


def test_dense_rank_matches_a_global_sort(spark):
    import random
    from pyspark.sql import Window
    rnd = random.Random(1)
    rows = [(rnd.choice([1, 2]), s) for s in rnd.sample(range(-10**9, 10**12), 5000)]
    df = spark.createDataFrame(rows, "side int, seq long")
    expected = sorted(map(tuple, df.withColumn("id", F.row_number().over(Window.orderBy("side", "seq"))).collect()))
    for width, fan_out in [(1 << 16, 1 << 12), (7, 3), (1, 2)]:
        got = features.dense_rank_by(df, "side", "seq", "id", width, fan_out)
        assert sorted(map(tuple, got.select("side", "seq", "id").collect())) == expected
