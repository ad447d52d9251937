"""Which request bodies are valid. The bodies are made up for the test."""

import pytest

from matchframe.operators import requests
from matchframe.schemas import API_REQUESTS

BODIES = {
    '{"player":"Ab C."}': True, ' {"player": "Ab C.", "x": [1]} ': True, '{"player":"Ab C."} x': False,
    '{"player":"Ab C."}}': False, '{"player":"Ab C."},{"player":"De F."}': False, '{"player":"Ab C."}{"player":"De F."}': False,
    '{"player":3}': False, '["player"]': False, '{"player":"Ab': False, "": False, None: False,
}


@pytest.mark.parametrize("body", BODIES)
def test_body(spark, body):
    values = {"request_id": 1, "method": "POST", "path": "/lookup_player_stats", "body": body}
    api = spark.createDataFrame([tuple(values.get(name) for name in API_REQUESTS.fieldNames())], API_REQUESTS)
    row = requests.parse_api_requests(api).first()
    assert row["valid"] == BODIES[body]
    assert (row["error"] is None) == row["valid"]
