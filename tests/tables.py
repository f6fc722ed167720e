"""Small source tables for tests. All names, trades and notes are synthetic."""

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deskbook.sources.schemas import SCHEMAS

EQUITY, FX = "Equity Desk", "FX Desk"
HEADER = "TRADE_ID,TRADE_DATE,TRADER_NAME,DESK,TICKER,QUANTITY,PRICE,TRADE_TYPE,NOTES"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

WORD_LISTS = {
    "sentiment_terms": [
        ("calm", 1),
        ("superb", 2),
        ("uneasy", -1),
        ("awful", -2),
        ("ok", 1),
    ],
    "signal_phrases": [
        ("wage",),
        ("wage print",),
        ("late wage print",),
        ("hedge roll",),
        ("roll hedge",),
        ("unused",),
    ],
    "driver_terms": [
        ("wage", "Market Signal", 1),
        ("print", "Market Signal", 2),
        ("review", "Market Signal", 2),
        ("review", "Execution Strategy", 2),
        ("hedge", "Execution Strategy", 2),
        ("roll", "Execution Strategy", 1),
    ],
}


def write_tables(directory: Path, **tables: Sequence[tuple]) -> str:
    """Write each source table as Parquet using its declared schema, and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        fields = [column.split(" ") for column in SCHEMAS[name].split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def day(day_number: int) -> date:
    """Return the date with day 1 as 2024-01-01. Values <= 0 fall before the minimum date for price bars."""
    return date(2023, 12, 31) + timedelta(day_number)


def moment(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_trade(
    trade_id,
    day_number,
    side,
    quantity,
    price,
    ticker="AAA",
    trader="Ada",
    desk=EQUITY,
    notes=None,
) -> tuple:
    return (
        trade_id,
        day(day_number),
        trader,
        desk,
        ticker,
        quantity,
        None if price is None else Decimal(price),
        side,
        notes,
    )


def make_stock_bar(day_number, open_price, close_price, ticker="AAA") -> tuple:
    prices = Decimal(open_price), Decimal(close_price)
    return day(day_number), ticker, prices[0], max(prices), min(prices), prices[1], 1000


def make_fx_bar(day_number, open_price, close_price, pair="EUR/USD") -> tuple:
    return make_stock_bar(day_number, open_price, close_price, pair)[:-1]


def make_trade_change(
    change_id, change_type, event_hour, received_hour, trade: tuple
) -> tuple:
    """Build a trade change record, with event and arrival times given in hours since 2024-01-01 UTC."""
    payload = [None] * 8 if change_type == "CANCEL" else trade[1:]
    return (
        change_id,
        trade[0],
        change_type,
        moment(event_hour),
        moment(received_hour),
        *payload,
    )


def generate_edge_case_tables(
    seed: int, trades: int = 600, ids: int = 900
) -> dict[str, list[tuple]]:
    """Generate all source tables with low cardinality, so nulls, duplicates, ties and reused keys occur together."""
    rng = random.Random(seed)
    stocks = ["AAA", "AAA", "BBB", "CCC/B", "NOBARS"]
    pairs = ["EUR/USD", "USD/EUR", "USD/JPY", "CHF/JPY", "CHF/SEK", "ABC/XYZ", "BASKET"]
    vocabulary = "calm SUPERB uneasy awful late Wage print hedge roll review 42 café o\N{KELVIN SIGN}".split()
    drivers = ["Market Signal", "Execution Strategy"]
    separators = [" ", " ", ", ", "_", "\n"]

    def choose_or_null(values: Sequence):
        return None if rng.random() < 0.04 else rng.choice(values)

    def random_price() -> Decimal | None:
        return choose_or_null(
            [
                Decimal(text)
                for text in (
                    "8",
                    "8",
                    "8.0004",
                    "9.5",
                    "10",
                    "10",
                    "12.3457",
                    "16",
                    "0",
                    "-4",
                )
            ]
        )

    def random_note() -> str | None:
        text = "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(6))
        )
        return choose_or_null(
            [text, text, text, "late wage print", "hedge roll hedge", " "]
        )

    def random_trade() -> tuple:
        desk = choose_or_null([EQUITY, EQUITY, EQUITY, FX, FX, FX, "FX", "Rates Desk"])
        return (
            choose_or_null(range(ids)),
            choose_or_null([day(n) for n in (0, 1, 2, 33)] if desk == FX else days),
            choose_or_null(["Ada", "Ada", "Ada", "Zoë", "Zoë", "ada ", "Émile"]),
            desk,
            choose_or_null(pairs + ["EUR/USD"] * 4 if desk == FX else stocks),
            choose_or_null([1, 2, 3, 5, 10, 10, 40, 0, -3]),
            random_price(),
            choose_or_null(["BUY", "SELL"] * 8 + ["buy"]),
            random_note(),
        )

    def random_bar(tickers: Sequence[str], dates: Sequence[date]) -> tuple:
        return (
            choose_or_null(dates),
            choose_or_null(tickers),
            random_price(),
            random_price(),
            random_price(),
            random_price(),
            choose_or_null([0, -5, 100, 2500]),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    days = [day(n) for n in (-1, 0, 1, 2, 3, 4, 8, 9, 31, 32, 33, 40)]
    changes = [
        make_trade_change(
            change_id,
            rng.choice(["NEW", "AMEND", "AMEND", "CANCEL"]),
            event_hour := rng.randrange(0, 200, 5) + 0.5,
            event_hour + rng.choice([0, 2, 2.001, 6, 30]),
            (rng.randrange(ids - 60, ids + 10), *random_trade()[1:]),
        )
        for change_id in range(150)
    ]
    revisions = [
        (
            revision_id,
            moment(rng.randrange(3)),
            rng.choice(days),
            rng.choice(stocks),
            *random_bar(stocks, days)[2:],
        )
        for revision_id in range(25)
    ]
    return {
        "trading_books": with_duplicates([random_trade() for _ in range(trades)]),
        "us_stock_metrics": with_duplicates(
            [random_bar(stocks[1:-1], days) for _ in range(50)]
        ),
        "forex_metrics": with_duplicates(
            [random_bar(pairs, [day(n) for n in (0, 1, 2, 33)])[:-1] for _ in range(50)]
        ),
        "weights_table": [
            ("North America", EQUITY, 0.5),
            ("North America", EQUITY, 0.5),
            ("Europe", EQUITY, None),
            ("Europe", FX, 0.25),
            ("Europe", FX, 7.0),
            ("EUROPE", None, -0.1),
            (None, "FX", 0.0),
        ],
        "trade_changes": with_duplicates(changes),
        "stock_revisions": with_duplicates(revisions),
        "trade_csv_lines": _generate_csv_lines(rng),
        "note_labels": [
            (
                label_id,
                random_note() or "",
                label_id % 5 == 0,
                choose_or_null(drivers),
                choose_or_null([-1.0, 0.3]),
                choose_or_null(["Wage", "hedge  roll"]),
            )
            for label_id in range(60)
        ],
        **WORD_LISTS,
    }


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    # Synthetic field values, deliberately malformed or unusual.
    edge_case_fields = [
        "",
        '""',
        '"7"',
        " 7",
        "+7",
        "1e3",
        "1.23456",
        ".5",
        "9" * 19,
        "2024-02-30",
        "2024-2-1",
        "٧",
        "a,b",
    ]
    edge_case_fields += [
        '"open',
        'in"side',
        '"a ""b"", c"',
        "back\\slash",
        "mid\rline",
        "-0",
    ]
    lines = [("only_header.csv", 1, HEADER)]
    for file_name in ("a.csv", "b c+d%20.csv", "ü=x/y:z.csv", "_hidden.csv", "007"):
        lines.append((file_name, 1, HEADER))
        for line_no in range(2, 60):
            price, side = ("12.5", "BUY") if line_no % 9 else ("13", "SELL")
            fields = [
                str(line_no),
                "2024-01-02",
                "Zoë",
                EQUITY,
                "AAA",
                "-10",
                price,
                side,
                '"one, two"',
            ]
            fields[rng.randrange(len(fields))] = rng.choice(edge_case_fields)
            lines.append(
                (
                    file_name,
                    line_no,
                    rng.choice(
                        [",".join(fields)] * 12 + ["", " ", HEADER, "1,2", "," * 8]
                    ),
                )
            )
    return rng.sample(lines, len(lines))
