"""Tests for decoding landed API responses. All bodies, including malformed ones, are synthetic."""

import os

from tests.support import at, collect_column, create_df, collect_records
from wickline import schemas
from wickline.queries.landing import candle_history_scan
from wickline.sources import responses

CANDLE = (
    '[1748736000000,"10.0","12.0","9.5","11.0","3.0",1748739599999,"0",4,"0","0","0"]'
)


def create_responses_df(spark, schema, source_key, *bodies):
    return create_df(
        spark,
        [(n, source_key, at(0), 200, body) for n, body in enumerate(bodies)],
        schema,
    )


def test_invalid_candles_are_dropped_without_shifting_positions(spark):
    quoted_time = CANDLE.replace("1748736000000", '"1748736000000"')
    placeholders = CANDLE.replace('"10.0"', '"-"').replace(
        '"3.0",1748739599999', "null,1.5"
    )
    pages_df = create_responses_df(
        spark, schemas.CANDLE_PAGES, "X", f"[[1,2],{quoted_time},{placeholders}]"
    )
    (candle,) = collect_records(responses.decode_candle_pages(pages_df))
    assert (candle["position"], candle["open_time"]) == (2, at(0))
    assert (candle["open_price"], candle["volume"], candle["close_time"]) == (
        "-",
        None,
        None,
    )


def test_malformed_page_is_rejected_entirely(spark):
    reason_by_body = {
        f"[{CANDLE},[17487": "not_json",
        f"[{CANDLE}] retry": "not_json",
        f"[{CANDLE}],[{CANDLE}]": "not_json",
        f"[{CANDLE},7]": "wrong_shape",
        f"[{CANDLE},null]": "wrong_shape",
        f'[{CANDLE},{{"value":[]}},{CANDLE}]': "wrong_shape",
        f'[{CANDLE},"[]"]': "wrong_shape",
        " \t": "no_body",
    }
    pages_df = create_responses_df(spark, schemas.CANDLE_PAGES, "X", *reason_by_body)
    assert responses.decode_candle_pages(pages_df).isEmpty()
    rejected_df = responses.rejected_responses({"candle_pages": pages_df})
    assert collect_column(rejected_df, "reason", "source_id") == list(
        reason_by_body.values()
    )


def test_market_caps_accept_only_numbers_and_nulls(spark):
    invalid_pairs = [
        '[1,"2"]',
        '[1,"NaN"]',
        "[1,true]",
        "[1,[2]]",
        '[1,{"market_caps":[]}]',
        "null",
        "3",
    ]
    invalid_bodies = [
        f'{{"market_caps":[[5,5],{pair},[6,6]],"prices":[]}}' for pair in invalid_pairs
    ]
    valid_body = '{"prices":{"market_caps":1},"market_caps":[[1.748736e12,1e999],[7],[0.5,1],[1,2,3]]}'
    responses_df = create_responses_df(
        spark,
        schemas.CAP_RESPONSES,
        "x",
        valid_body,
        '[{"market_caps":[[1,1]]}]',
        *invalid_bodies,
    )
    decoded_df = responses.decode_cap_responses(responses_df).select(
        "observed_at", "market_cap"
    )
    assert collect_records(decoded_df) == [{"observed_at": at(0), "market_cap": None}]
    rejected_df = responses.rejected_responses({"cap_responses": responses_df})
    assert collect_column(rejected_df, "reason") == ["wrong_shape"] * (
        len(invalid_bodies) + 1
    )


def test_quote_type_mismatch_nulls_only_the_affected_field(spark):
    sparklines = [
        "5",
        '"x"',
        "[1,2]",
        '{"price":7}',
        '{"price":[1,"x",3]}',
        '{"price":[{"id":"no"},2]}',
    ]
    sparklines += [
        '{"price":{"id":"no"}}',
        '[{"price":[1]}]',
        '{"price":[[1],2]}',
        '{"price":""}',
    ]
    record_template = '{"current_price":"9","sparkline_in_7d":%s,"market_cap_rank":1.5,"id":"a","market_cap":2}'
    body = "[" + ",".join(record_template % sparkline for sparkline in sparklines) + "]"
    quotes_df = responses.decode_quotes(
        create_responses_df(spark, schemas.MARKET_SNAPSHOTS, 1, body)
    )
    actual_df = quotes_df.select(
        "coin_id", "market_cap", "current_price", "market_cap_rank", "sparkline"
    )
    assert actual_df.collect() == [("a", 2.0, None, None, None)] * len(sparklines)


def test_polls_accept_empty_array_and_reject_invalid_shapes(spark):
    bodies = [
        "[]",
        '{"id":"a"}',
        '[{"id":"a"},1]',
        '[{"id":"a"},[{"id":"b"}]]',
        '[{"id":[1,,2]}]',
    ]
    polls_df = responses.decode_polls(
        create_responses_df(spark, schemas.MARKET_SNAPSHOTS, 1, *bodies)
    )
    assert polls_df.select("snapshot_id", "quotes").collect() == [(0, [])]


def test_reads_candle_pages_from_json_files(spark, tmp_path):
    corrected = CANDLE.replace('"11.0"', '"11.5"')
    files = {
        "symbol=007/a.json": f"[\n{corrected}\n]",
        "symbol=007/b.json": f"[{CANDLE}]",
        "symbol=X/a.json": f"[{CANDLE}]",
        "symbol=Y/a.json": f"[{CANDLE}",
        "symbol=Z/a.tmp": f"[{CANDLE}]",
    }
    for age, (name, body) in enumerate(files.items()):
        file = tmp_path / "candle_pages" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(body)
        os.utime(file, (1000 - age, 1000 - age))
    history_df = candle_history_scan(spark, str(tmp_path)).select(
        "symbol", "close_price", "versions"
    )
    assert sorted(history_df.collect()) == [("007", "11.5", 2), ("X", "11.0", 1)]


def test_rejects_envelope_injection_and_allows_duplicate_keys(spark):
    bodies = f'[{CANDLE}]],"a":[2', f'[{CANDLE},[{{"a":1,"a":2}}]]'
    pages_df = create_responses_df(spark, schemas.CANDLE_PAGES, "A", *bodies)
    rejected_df = responses.rejected_responses({"candle_pages": pages_df})
    assert rejected_df.select("source_id", "reason").collect() == [(0, "not_json")]
    assert collect_column(responses.decode_candle_pages(pages_df), "page_id") == [1]
