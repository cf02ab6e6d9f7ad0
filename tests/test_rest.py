"""Fetching and landing; the replies are made up for the test."""

import json

import pytest

from closingbell.plans import jobs, tasks
from closingbell.session import fresh_dir
from closingbell.sources.rest import fetch_requests, http_sender, land_replies, recorded_reply
from closingbell.sources.tables import read_table

REQUESTS = "request_id long, requested_date string, request string, replies array<struct<http_status int, body string>>"
BUSY, GOOD = (429, "slow down"), (200, "{}")


def rates(day, usd=1.25, **more):
    return 200, json.dumps({"success": True, "base": "EUR", "date": day, "rates": {"USD": usd, "CNY": 8.0}} | more)


def prices(*records):
    return 200, json.dumps({"data": [dict(zip(("date", "symbol", "close"), r)) for r in records]})


@pytest.fixture
def store(spark):
    return jobs.open_store(spark, fresh_dir(spark, "test-fetch"))


def test_tries_again_until_an_answer(spark):
    requests = spark.createDataFrame([
        (1, None, "/a", [GOOD]), (2, None, "/b", [None, BUSY, (503, None), GOOD]), (3, None, "/c", [(404, "no")]),
        (4, None, "/d", [BUSY] * 5 + [GOOD]), (5, None, "/e", [None]), (6, None, "/f", None)], REQUESTS)
    got = {r.response_id: r for r in fetch_requests(requests, recorded_reply, pause=0).collect()}
    assert {i: (r.http_status, r.tries, r.error) for i, r in got.items()} == {
        1: (200, 1, None), 2: (200, 4, None), 3: (404, 1, None), 4: (429, 5, None),
        5: (None, 5, "ConnectionError"), 6: (None, 5, "ConnectionError")}


def test_answered_requests_are_not_sent_again(spark, store):
    first = spark.createDataFrame([(1, None, "/a", [GOOD]), (2, None, "/b", [BUSY] * 5)], REQUESTS)
    assert land_replies(store, "landed", first, recorded_reply, pause=0).count() == 2
    second = spark.createDataFrame([(1, None, "/a", [(200, "new")]), (2, None, "/b", [GOOD])], REQUESTS)
    landed = land_replies(store, "landed", second, recorded_reply, pause=0)
    assert sorted((r.response_id, r.http_status, r.body) for r in landed.collect()) == [
        (1, 200, "{}"), (2, 200, "{}"), (2, 429, "slow down")]


def test_plain_http_is_refused():
    with pytest.raises(ValueError):
        http_sender("http://feed.example")


def test_fetched_feeds_are_published_and_a_second_run_changes_nothing(spark, store):
    requests = spark.createDataFrame([
        (7, "2025-01-02", "/2025-01-02", [BUSY, rates("2025-01-02")]),
        (3, "2025-01-02", "/2025-01-02", [rates("2025-01-02", usd=9.0)]),  # a smaller id loses
        (8, "2025-01-03", "/2025-01-03", [rates("2025-01-03", base="USD")]),
        (9, None, "/eod", [None, prices(("2025-01-02T00:00:00+0000", "A", 5.0), ("2025-01-03T00:00:00+0000", "A", 6.0))]),
        (4, None, "/eod", [prices(("2025-01-02T00:00:00+0000", "A", 4.0), ("2025-01-02T00:00:00+0000", "B", 2.5))]),
        (5, None, "/eod", [(401, "{}")])], REQUESTS)
    for _ in range(2):
        closes = jobs.fetch_and_publish_closes(store, requests, recorded_reply, pause=0)
        assert sorted((str(r.date), r.symbol, float(r.close_eur), float(r.close_cny)) for r in closes.collect()) == [
            ("2025-01-02", "A", 4.0, 32.0), ("2025-01-02", "B", 2.0, 16.0)]
        assert store.read("fx_response_quarantine").collect()[0].reason == "wrong_base"


def test_backfill_asks_only_for_missing_days(spark, store):
    day = lambda d: f"2025-01-0{d}"
    store.replace("stock_price", spark.sql(
        "SELECT date'2025-01-01' + i date, 'A' symbol, 1D open, 1D high, 1D low, 2.5D close, 1D volume, 'X' exchange "
        "FROM (SELECT explode(sequence(0, 3)) i)"))
    store.replace("currency_exchange_rate", spark.sql(
        "SELECT date'2025-01-01' date, 'EUR' base, 1D rate_usd, 1D rate_cny, 1D rate_inr, 1D rate_aud"))
    requests = spark.createDataFrame([
        (1, day(1), "/1", [rates(day(1))]), (2, day(2), "/2", [rates(day(2))]), (3, day(3), "/3", [rates(day(4))]),
        (4, day(4), "/4", [(500, None)] * 5)], REQUESTS)
    recovered = jobs.backfill_fx_rates(store, requests, recorded_reply, pause=0).collect()
    assert [(str(r.date), float(r.close_eur)) for r in recovered] == [(day(2), 2.0)]
    assert sorted(r.response_id for r in store.read("landed_replies").collect()) == [2, 3, 4]
    assert {r.response_id: r.reason for r in store.read("fx_response_quarantine").collect()} == {3: "other_day", 4: "http_status"}
    assert jobs.backfill_fx_rates(store, requests, recorded_reply, pause=0).collect() == []
    assert sorted(r.response_id for r in store.read("landed_replies").collect()) == [2, 3, 3, 4, 4]


def test_every_recorded_request_is_landed(spark, sf0001):
    landed = tasks.source_rest_json(spark, sf0001)
    requests = read_table(spark, sf0001, "feed_requests")
    assert landed.count() == requests.count()
    recorded = landed.join(requests.selectExpr("request_id response_id", "replies"), "response_id").selectExpr(
        "http_status", "body", "get(replies, tries - 1) reply", "exists(slice(replies, 1, tries - 1), x -> x.http_status IN (200, 401, 404)) over")
    assert recorded.where("over OR NOT (http_status <=> reply.http_status AND body <=> reply.body)").count() == 0
