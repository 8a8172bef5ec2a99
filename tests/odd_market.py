"""A small edge-case market dataset. All of it, including the corrupt bodies, is synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta

NOW = datetime(2026, 1, 1, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

ASSETS = [
    ("Alder", "ALDUSD", "alder", 7, True),
    ('Birch, "Wrapped"/Pool', "BIRUSD", "birch", 2, True),
    ("Cèdre 币", "CEDUSD", "cedre", None, False),
    ("ALDER", "ALD2USD", "alder", 3, False),
    ("Dormant", "DORUSD", "dormant", 9, False),
    ("Zero", "ZERUSD", "zero", 4, False),
]
EDGE_CASE_NUMBERS = [
    None,
    "-",
    "null",
    "NULL",
    "None",
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "n/a",
    "1,234.50",
    "12.5d",
    "0x1F",
    "0x1p3",
    "1_0",
    "١٢",
    "\x0112",
    "1 2",
    ".",
    "e5",
    " 12.5\t",
    "+7",
    "1.5e2",
    ".5",
    "5.",
    "0",
    "-3",
]
INVALID_BODIES = [
    None,
    "",
    " \n",
    "<html>Bad gateway</html>",
    '{"code":-3}',
    "[[1,",
    "[] trailing",
    "[][]",
    "null",
    "[null]",
    "[1]",
    "['a']",
    '"text"',
    '{"market_caps":[[1,"x"]]}',
    '{"market_caps":null}',
]


def hours_ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


def to_epoch_millis(timestamp: datetime) -> int:
    return round(timestamp.timestamp() * 1000)


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "assets": ASSETS,
        "raw_candles": raw_candles(rng),
        "candle_pages": candle_pages(rng),
        "cap_responses": cap_responses(rng),
        "market_snapshots": market_snapshots(rng),
        "trades": trades(rng),
        "past_predictions": past_predictions(rng),
        "signal_requests": signal_requests(rng),
        "board_searches": board_searches(rng),
    }


def raw_candles(rng: random.Random) -> list[tuple]:
    ages_by_asset = {
        "Alder": [*range(1500, -3, -1), 100.5, 100.25],
        "ALDER": [900, 3, 0, -2],
        'Birch, "Wrapped"/Pool': [
            9000,
            8760,
            6000,
            *range(3000, 2900, -1),
            *range(260, 0, -1),
        ],
        "Cèdre 币": [400.5, *range(400, 168, -1), 168],
        "Zero": [2, 1],
        "Stranger ": [5.75],
        "-": [50, 20],
    }
    rows = []
    for name, ages in ages_by_asset.items():
        price = rng.uniform(5, 500)
        for age in ages:
            price *= rng.uniform(0.98, 1.02)
            close = {"Cèdre 币": 0.1, "Zero": 0.0}.get(name, price)
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                ohlcv = [
                    f"{value:.4f}"
                    for value in (price, price * 1.1, price * 0.9, close, 20 * price)
                ]
                if rng.random() < 0.08:
                    ohlcv[rng.randrange(5)] = rng.choice(EDGE_CASE_NUMBERS)
                close_time_ms = rng.choice(
                    [to_epoch_millis(hours_ago(age - 1)) - 1] * 20
                    + [None, to_epoch_millis(NOW) * 1000, -1]
                )
                market_cap = rng.choice([1e6 * round(price)] * 20 + [None, NAN, INF])
                loaded_at = hours_ago(age - rng.choice([1, 1, 1, 30, 168, 1200]))
                rows.append(
                    (
                        len(rows),
                        name,
                        hours_ago(age),
                        *ohlcv,
                        close_time_ms,
                        market_cap,
                        loaded_at,
                    )
                )
    rng.shuffle(rows)
    return rows


def _add_failed_responses(
    responses: list[tuple], request_key, rng: random.Random
) -> list[tuple]:
    """Append one response for each failure mode, then assign sequential IDs."""
    invalid_responses = [
        (request_key, hours_ago(rng.randrange(-2, 3)), 200, body)
        for body in INVALID_BODIES
    ]
    http_errors = [
        (request_key, hours_ago(-5), status, responses[0][3])
        for status in (None, 429, 500)
    ]
    return [
        (response_id, *response)
        for response_id, response in enumerate(
            responses + invalid_responses + http_errors
        )
    ]


def candle_pages(rng: random.Random) -> list[tuple]:
    def make_candle(age: float) -> list:
        price = 50 + age / 10 + rng.random()
        ohlcv = [
            f"{value:.3f}" for value in (price, price + 1, price - 1, price + 0.5, 100)
        ]
        return [
            to_epoch_millis(hours_ago(age)),
            *ohlcv,
            to_epoch_millis(hours_ago(age - 1)) - 1,
            "0",
            1,
            "0",
            "0",
            "0",
        ]

    pages = [("ALDUSD", hours_ago(1), 200, "[]")]
    for symbol in ("ALDUSD", "BIRUSD", "CEDUSD", "ZERUSD", "aldusd"):
        for min_age, max_age in ((100, 230), (-2, 120), (-2, 4)):
            body = [make_candle(age) for age in range(max_age, min_age, -1)]
            pages.append(
                (
                    symbol,
                    hours_ago(min_age),
                    200,
                    json.dumps(body, indent=rng.choice([None, 1])),
                )
            )
        edge_cases = [
            make_candle(age) for age in (9000, 8760, 7.5, 0.5, 6, 6, 5, 4, 3, 2, 1)
        ]
        edge_cases[5][4], edge_cases[6][1], edge_cases[7][6] = "-", None, "soon"
        edge_cases[8][0], edge_cases[9][0] = None, str(edge_cases[9][0])
        pages.append(
            (
                symbol,
                hours_ago(-2),
                200,
                json.dumps([*edge_cases, [], make_candle(9)[:4], [*make_candle(9), 0]]),
            )
        )
    return _add_failed_responses(pages, "ALDUSD", rng)


def cap_responses(rng: random.Random) -> list[tuple]:
    ages_by_coin = {
        "alder": [250.5, *range(240, -24, -24)],
        "birch": [220, 219.9, 219.1, 100, 50.25, 0.75],
        "zero": [3000, 1500.5],
        "dormant": [10.5],
        "unknown": [5, 4],
    }
    responses = [("alder", hours_ago(0), 200, '{"market_caps": []}')]
    for coin, ages in ages_by_coin.items():
        for fetch_age in (1, 1, 0):
            pairs = [
                [
                    to_epoch_millis(hours_ago(age)),
                    None if age == 24 else rng.uniform(1e6, 9e6),
                ]
                for age in ages
            ]
            pairs += [
                pairs[0][:1],
                [None, 1],
                [pairs[0][0] + 0.5, 1],
                [-5, 1],
                [float(pairs[0][0]), 5],
            ]
            rng.shuffle(pairs)
            responses.append(
                (
                    coin,
                    hours_ago(fetch_age),
                    200,
                    json.dumps({"prices": "x", "market_caps": pairs}),
                )
            )
    return _add_failed_responses(responses, "alder", rng)


def market_snapshots(rng: random.Random) -> list[tuple]:
    def make_quote(coin: str) -> dict:
        fields = {
            "id": coin,
            "symbol": coin[:3],
            "name": coin.title() + rng.choice(["", " (100%)", " Ñ_x"]),
            "image": f"{coin}.png",
            "current_price": rng.choice(
                [1234.5, 2.675, 1, 0.999999996, 1.5e-7, 0.5, 0, -1234.5, "7"]
            ),
            "market_cap": rng.choice([5e9, 5e9, 12345, 7.5, True]),
            "market_cap_rank": rng.choice([1, 2, 3, "4"]),
            "price_change_percentage_24h": rng.choice(
                [1.005, -0.001, 0, -12.345, "n/a"]
            ),
            "sparkline_in_7d": rng.choice(
                [{"price": [1, None, 2.5]}, {"price": []}, {}, 4]
            ),
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() > 0.05
        }
        return {
            name: value if rng.random() > 0.05 else None
            for name, value in sampled_fields.items()
        }

    coins = ["alder", "birch", "elm", "fir", "gum", "hazel", "Alder"]
    snapshots = []
    for _ in range(150):
        quotes = [
            make_quote(coin)
            for coin in rng.choices(coins, k=rng.choice([0, 4, 6, 9, 12]))
        ]
        body = json.dumps(quotes, ensure_ascii=rng.random() < 0.5)
        snapshots.append(
            (
                rng.choice([1] * 30 + [*range(2, 9)]),
                hours_ago(rng.randrange(40)),
                200,
                body,
            )
        )
    return _add_failed_responses(
        [*snapshots, (2, hours_ago(-1), 200, "[ ]"), (9, hours_ago(1), 503, "[]")],
        1,
        rng,
    )


def trades(rng: random.Random) -> list[tuple]:
    rows = []
    for symbol, count in (
        ("ALDUSD", 1700),
        ("BIRUSD", 60),
        ("CEDUSD", 30),
        ("NOPE", 1),
    ):
        for trade_id in range(count):
            price = 0.1 if symbol == "CEDUSD" else round(rng.uniform(90, 110), 2)
            price = rng.choice([price] * 60 + [None, NAN, INF, 0.0])
            quantity = rng.choice([rng.randrange(1, 99) / 4] * 60 + [None, 0.0, -1.0])
            age = rng.choice([24, rng.randrange(1200) / 4])
            rows += [(trade_id, symbol, hours_ago(age), price, quantity)] * rng.choice(
                [1] * 9 + [3]
            )
    rng.shuffle(rows)
    return rows


def past_predictions(rng: random.Random) -> list[tuple]:
    rows = []
    for day, count in ((1, 150), (8, 150), (22, 150), (29, 7), (30, 2)):
        for _ in range(count):
            name = rng.choice(
                ["Alder"] * 5 + ["ALDER", "Cèdre 币", "", ' two\r\nlines, "\\" ']
            )
            actual = (
                0.1 if name == "Cèdre 币" else rng.choice([*range(90, 110), 0, None])
            )
            predicted = rng.choice(
                [actual] * 4 + [rng.uniform(80, 120)] * 9 + [None, NAN, -INF]
            )
            rows.append(
                (
                    len(rows),
                    date(2025, 12, day),
                    name,
                    hours_ago(rng.randrange(60)),
                    actual,
                    predicted,
                )
            )
    microsecond_timestamp = hours_ago(1) + timedelta(microseconds=1)
    return [
        *rows,
        (len(rows), date(2025, 12, 15), "Alder", microsecond_timestamp, None, 1.0),
    ]


def signal_requests(rng: random.Random) -> list[tuple]:
    coins = [
        "alder",
        "ALDER",
        "aLdEr",
        None,
        None,
        "CÈDRE 币",
        "dormant",
        "zero",
        " alder",
        "",
        "-",
    ]
    rows = [
        (request_id, hours_ago(rng.randrange(-8, 3300) / 2), rng.choice(coins))
        for request_id in range(600)
    ]
    return rows + rows[:40]


def board_searches(rng: random.Random) -> list[tuple]:
    search_terms = [
        None,
        "",
        "  ",
        "ALD",
        "\tfir\N{NO-BREAK SPACE}",
        "%",
        "_",
        "(1",
        ".",
        "ñ",
        "n",
        "zzz",
    ]
    return [
        (
            search_id,
            rng.choice([1, 1, 2, 3, 9, 10]),
            hours_ago(rng.randrange(-3, 45)),
            rng.choice(search_terms),
        )
        for search_id in range(120)
    ]
