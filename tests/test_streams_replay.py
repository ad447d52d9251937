"""The limiter streams under replayed batches and input after the end. The log
lines are made up for the test."""

import datetime

import pytest

from matchframe.operators import limiters
from matchframe.schemas import API_REQUESTS
from matchframe.streaming import limiter_stream

START = datetime.datetime(2026, 1, 1)


def lines(spark, ids):
    """Two clients in fast bursts, one request every two seconds each."""
    rows = []
    for i in ids:
        values = {"request_id": i, "received_at": START + datetime.timedelta(seconds=i), "client_ip": f"192.0.2.{i % 2}",
                  "browser_id": f"b{i % 2}", "method": "POST", "path": "/predict_winner", "status": 200, "duration_ms": 5}
        rows.append(tuple(values.get(name) for name in API_REQUESTS.fieldNames()))
    return spark.createDataFrame(rows, API_REQUESTS)


@pytest.mark.parametrize("kind", [limiters.TTL_COUNTER, limiters.SLIDING_LOG])
def test_replays_and_late_input_change_no_decision(spark, tmp_path, kind):
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    first, second, third = range(40), range(2000, 2040), range(2040, 2060)
    for batch_id, ids in ((0, first), (0, first), (1, second), (0, first), (1, second)):
        limiter_stream.process_batch(spark, lines(spark, ids), batch_id, kind, state, out)
    limiter_stream.finish(spark, kind, state, out)
    limiter_stream.finish(spark, kind, state, out)
    limiter_stream.process_batch(spark, lines(spark, third), 2, kind, state, out)
    limiter_stream.finish(spark, kind, state, out)
    got = sorted(map(tuple, limiter_stream.read_decisions(spark, out).collect()))
    decide = limiters.admit_ttl_counter if kind == limiters.TTL_COUNTER else limiters.admit_sliding_log
    wanted = decide(lines(spark, [*first, *second, *third])).collect()
    assert got == sorted((row["request_id"], "admitted" if row["admitted"] else "rejected") for row in wanted)
