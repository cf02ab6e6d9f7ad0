import datetime as dt
import json

import pytest

from closingbell.sources import feeds

T0 = dt.datetime(2024, 5, 25, 12, 0, 0)


def fx_frame(spark, bodies, status=200):
    rows = [(i + 1, "2024-05-25", "/api", T0, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, requested_date string, request string, "
                                       "fetched_at timestamp, http_status int, body string")


def eod_frame(spark, bodies, status=200):
    rows = [(i + 1, "/v1/eod", T0, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, request string, fetched_at timestamp, "
                                       "http_status int, body string")


def test_rate_payloads_become_rate_rows(spark):
    bodies = [
        json.dumps({"success": True, "timestamp": 1629878400, "historical": False, "base": "EUR",
                    "date": "2024-05-25", "rates": {"USD": 1.08, "CNY": 7.86, "INR": 90.16, "AUD": 1.64}}),
        json.dumps({"success": True, "timestamp": 1629964800, "historical": True, "base": "EUR",
                    "date": "2024-05-24", "rates": {"AUD": 1.65, "INR": 90.15, "CNY": 7.84, "USD": 1.07, "GBP": 0.9}}),
    ]
    rows = feeds.normalize_fx_rates(fx_frame(spark, bodies)).orderBy("date").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (dt.date(2024, 5, 24), "EUR", 1.07, 7.84, 90.15, 1.65),
        (dt.date(2024, 5, 25), "EUR", 1.08, 7.86, 90.16, 1.64),
    ]


def test_rate_quarantine_reasons_in_order(spark):
    good = {"success": True, "base": "EUR", "date": "2025-03-01", "rates": {"USD": 1.04}}
    bodies = [
        json.dumps(good)[:-5],                               # truncated
        json.dumps({"success": False, "error": {"code": 104, "type": "usage_limit_reached"}}),
        json.dumps({**good, "date": "2025-02-30"}),
        json.dumps({**good, "base": "USD"}),
        json.dumps({**good, "rates": {"USD": 0}}),
        json.dumps({**good, "rates": {"CNY": 8.0}}),
        json.dumps(good),
    ]
    q = feeds.quarantine_fx_responses(fx_frame(spark, bodies)).orderBy("response_id").collect()
    assert [r.reason for r in q] == ["unparseable", "not_success", "bad_date", "wrong_base",
                                     "bad_usd_rate", "bad_usd_rate"]
    errors = feeds.quarantine_fx_responses(fx_frame(spark, [json.dumps(good)], status=500)).collect()
    assert [r.reason for r in errors] == ["http_status"]


def _record(symbol, o, h, low, c, v, date="2024-05-24T00:00:00+0000"):
    return {"date": date, "symbol": symbol, "open": o, "high": h, "low": low, "close": c, "volume": v,
            "adj_high": h * 0.9, "adj_low": low * 0.9, "adj_close": c * 0.9, "adj_open": o * 0.9,
            "adj_volume": v, "split_factor": 1.0, "dividend": 0.0}


def test_price_envelope_becomes_price_rows(spark):
    body = json.dumps({"data": [_record("AAPL", 145.3, 147.2, 144.1, 146.8, 100000),
                                _record("MSFT", 250.0, 255.0, 248.0, 252.5, 150000)]})
    rows = feeds.normalize_eod_prices(eod_frame(spark, [body])).orderBy("position").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (dt.date(2024, 5, 24), "AAPL", 145.3, 147.2, 144.1, 146.8, 100000.0, None),
        (dt.date(2024, 5, 24), "MSFT", 250.0, 255.0, 248.0, 252.5, 150000.0, None),
    ]


def test_trade_day_keeps_the_senders_day(spark):
    body = json.dumps({"data": [_record("X", 1.0, 1.0, 1.0, 1.0, 1, date="2024-05-24T00:00:00+0900")]})
    row = feeds.normalize_eod_prices(eod_frame(spark, [body])).first()
    assert row.date == dt.date(2024, 5, 24)


def test_non_numbers_read_as_null_and_every_envelope_counts(spark):
    rec = _record("X", 1.0, 2.0, 0.5, 1.5, 10)
    rec["volume"] = "12"  # made-up malformed value for the test
    bodies = [json.dumps({"data": [rec]}), json.dumps({"data": [_record("Y", 1, 1, 1, 1, 1)]}),
              "Internal Server Error", None, json.dumps({"data": []})]
    rows = feeds.explode_records(eod_frame(spark, bodies)).orderBy("response_id").collect()
    assert [(r.symbol, r.volume) for r in rows] == [("X", None), ("Y", 1.0)]
    q = feeds.quarantine_eod_responses(eod_frame(spark, bodies)).orderBy("response_id").collect()
    assert [(r.response_id, r.reason) for r in q] == [(3, "unparseable"), (4, "unparseable"), (5, "no_data")]


def test_date_spine_counts_back_from_latest(spark):
    bodies = [json.dumps({"success": True, "base": "EUR", "date": "2025-03-03", "rates": {"USD": 1.0}})]
    latest = feeds.latest_rate_date(fx_frame(spark, bodies))
    spine = feeds.date_spine(latest, 3).orderBy("day_rank").collect()
    assert [(r.request_date, r.day_rank) for r in spine] == [
        (dt.date(2025, 3, 3), 1), (dt.date(2025, 3, 2), 2), (dt.date(2025, 3, 1), 3)]
    empty = feeds.latest_rate_date(fx_frame(spark, ["not json"]))
    assert empty.first().latest_date is None
    assert feeds.date_spine(empty, 6).count() == 0


@pytest.mark.parametrize("field, value", [
    ("success", '"true"'), ("timestamp", '"1"'), ("timestamp", "1.5"), ("historical", "0"), ("base", "123"), ("base", "true"),
    ("date", "20250102"), ("date", "[]"), ("USD", '"1.25"'), ("CNY", "true"), ("INR", "{}"), ("AUD", '"NaN"'), ("type", "7")])
def test_rate_field_of_another_json_type_is_null(spark, field, value):
    good = {"success": "true", "timestamp": "1", "historical": "false", "base": '"EUR"', "date": '"2025-01-02"',
            "USD": "1", "CNY": "8", "INR": "90.5", "AUD": "1.5", "type": '"made_up"'}

    def parsed(values):
        top = ", ".join(f'"{k}": {values[k]}' for k in ("success", "timestamp", "historical", "base", "date"))
        rates = ", ".join(f'"{k}": {values[k]}' for k in ("USD", "CNY", "INR", "AUD"))
        body = f'{{{top}, "rates": {{{rates}}}, "error": {{"type": {values["type"]}}}}}'
        row = spark.createDataFrame([(1, None, 200, body)], "response_id long, fetched_at timestamp, http_status int, body string")
        return feeds.parse_fx_responses(row).first().asDict()

    column = {"type": "error_type"}.get(field, f"rate_{field.lower()}" if field.isupper() else field)
    whole = parsed(good)
    assert None not in [v for k, v in whole.items() if k != "fetched_at"]
    assert parsed(good | {field: value}) == whole | {column: None}
