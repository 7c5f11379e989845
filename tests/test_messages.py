"""Topic messages round-trip exactly to the tables they publish."""

from __future__ import annotations

import json
import math

from tickflow.plans import news, social


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-15) or (math.isnan(a) and math.isnan(b))
    return a == b


def test_metric_messages_round_trip(spark, sf001):
    table = {(r.coin, r.time_ms): r.asDict() for r in social.social_table(spark, sf001).collect()}
    msgs = social.social_messages_json(spark, sf001).collect()
    assert len(msgs) == len(table)
    for m in msgs:
        body = json.loads(m.value)
        row = table[(body["coin"], body["time_ms"])]
        assert m.key == f"{row['coin']}:{row['time']}"
        assert all(_same(body.get(k), v) for k, v in row.items())


def test_news_messages_round_trip(spark, sf001):
    table = {r.id: r.asDict() for r in news.news_table(spark, sf001).collect()}
    msgs = news.news_messages_json(spark, sf001).collect()
    assert len(msgs) == len(table) and {m.key for m in msgs} == {"news"}
    for m in msgs:
        body = json.loads(m.value)
        assert all(_same(body.get(k), v) for k, v in table[body["id"]].items())
