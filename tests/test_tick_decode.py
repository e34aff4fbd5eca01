"""Decoding stored trade-endpoint responses (all bodies made up for the test)."""

from __future__ import annotations

from lotledger.sources import ticks_json

GOOD = '{"error":[],"result":{"XETHZEUR":[["1000.5","0.25",1700000000.1234,"b","l","",7],["1001","1",1700000001,"s","m","",8]],"last":"17"}}'
LAST_FIRST = '{"error":[],"result":{"last":"9","ETH-EUR":[["5","2",1700000002.5,"b","m","x",9]]}}'
EMPTY_LIST = '{"error":[],"result":{"ETH-EUR":[],"last":"9"}}'
ERROR = '{"error": ["EGeneral:Too many requests"]}'
TRUNCATED = '{"error":[],"result":{"ETH-EUR":[["5","2",17000'
ONLY_CURSOR = '{"error":[],"result":{"last":"9"}}'
BAD_FIELD = '{"error":[],"result":{"K":[["abc","1",1700000003,"b","m","",10]]}}'


def test_decode_and_rejects(spark):
    bodies = [(1, GOOD), (2, LAST_FIRST), (3, EMPTY_LIST), (4, ERROR), (5, TRUNCATED), (6, ""), (7, ONLY_CURSOR), (8, BAD_FIELD)]
    df = spark.createDataFrame([(i, "etheur", 0, None, b) for i, b in bodies],
                               "request_id bigint, pair string, since bigint, fetched_at timestamp_ntz, body string")
    ticks = {(r.request_id, r.position): r for r in ticks_json.decode_ticks(df).collect()}
    assert set(ticks) == {(1, 0), (1, 1), (2, 0), (8, 0)}
    t = ticks[(1, 0)]
    assert (t.pair, t.price, t.volume, t.time, t.buy_sell, t.market_limit, t.misc, t.id) == (
        "etheur", 1000.5, 0.25, 1700000000.1234, "b", "l", "", 7)
    assert ticks[(2, 0)].misc == "x" and ticks[(1, 1)].price == 1001.0
    assert ticks[(8, 0)].price is None and ticks[(8, 0)].id == 10
    rejects = {r.request_id: r.reason for r in ticks_json.payload_rejects(df).collect()}
    assert rejects == {4: "no_result", 5: "unparseable", 6: "empty", 7: "no_key"}


def test_text_after_the_response_makes_it_unusable(spark):
    """Made-up responses: one cleanly closed, one followed by a piece of a web page, one doubled."""
    good = '{"error":[],"result":{"XXBTZEUR":[["100.0","1.0",60.5,"b","l","",1]],"last":"1"}}'
    rows = spark.createDataFrame([(1, "xbteur", good), (2, "xbteur", good + " <html>"), (3, "xbteur", good + "," + good)], "request_id long, pair string, body string")
    assert [r.request_id for r in ticks_json.decode_ticks(rows).collect()] == [1]
    assert sorted((r.request_id, r.reason) for r in ticks_json.payload_rejects(rows).collect()) == [(2, "unparseable"), (3, "unparseable")]


def test_only_strict_json_is_usable(spark):
    """Made-up responses: single quotes and a bare NaN are not JSON."""
    good = '{"error":[],"result":{"K":[["100.0","1.0",60.5,"b","l","",1]],"last":"1"}}'
    bodies = [(1, good), (2, good.replace('"', "'")), (3, good.replace("60.5", "NaN")), (4, good.replace('"K"', "'K'"))]
    rows = spark.createDataFrame([(i, "xbteur", b) for i, b in bodies], "request_id long, pair string, body string")
    assert [r.request_id for r in ticks_json.decode_ticks(rows).collect()] == [1]
    assert sorted(r.request_id for r in ticks_json.payload_rejects(rows).collect()) == [2, 3, 4]


def test_minutes_are_answered_only_by_responses_with_a_price(spark):
    good = '{"error":[],"result":{"K":[["100.0","1.0",60.5,"b","l","",1]],"last":"1"}}'
    bodies = [(1, 60, good), (2, 120, EMPTY_LIST), (3, 180, BAD_FIELD), (4, 240, ERROR), (5, 120, good), (6, 60, TRUNCATED)]
    rows = spark.createDataFrame([(i, "etheur", s, b) for i, s, b in bodies], "request_id long, pair string, since long, body string")
    assert sorted(map(tuple, ticks_json.answered_requests(rows).collect())) == [("etheur", 60), ("etheur", 120)]
