"""Small input tables covering the edge cases that the schemas allow.

All malformed numbers, dates and CSV contents are synthetic test data.
"""

import random
from datetime import date, datetime

from tests.support import ARRIVAL_TIMESTAMP, NAN, month, read_table_rows, write_tables
from troycast.domain import PANEL_VALUES, SPLIT_METRICS
from troycast.sources.tables import SCHEMAS

MAX_BIGINT_ID = 2**63 - 1
LATE_TIMESTAMP = datetime(2026, 1, 1)

NUMBER_TEXTS = [
    None,
    "",
    " ",
    ".",
    "-",
    "+5e2",
    "5.",
    ".5e3",
    "1e999",
    "-1e999",
    "1e-999",
    "9" * 400,
    "nan",
    "Infinity",
    "-inf",
    "0x1F",
    "300d",
    "300f",
    "3 00",
    "３００",
    "-0",
    '"1,234.50"',
    "1.234,50",
    "\n250\r\n",
    "\x0b250",
    "50",
    "200",
    "2000",
    "5000",
    "49.99",
    "5000.01",
    "1e",
    "e5",
    "4e+2",
]
QUOTE_DATES = [
    None,
    "",
    "02-29-2020",
    "02-29-2021",
    "13-01-2020",
    "0-1-2020",
    "1-0-2020",
    "1-1-0999",
    "1-1-1000",
    "10-10-1582",
    "12-31-9998",
    "12-31-1999",
    "1-1-2000",
    "3-4-2020\n",
    " 3-4-2020",
    "3 -\t4 - 2020",
    "3-4-2020-",
    "3-4-2020-a\nb",
    "3-4-20200",
    "003-4-2020",
    "٣-٤-٢٠٢٠",
    "3/4/2020",
]
OBSERVATION_DATES = [
    None,
    "",
    "2020-3-4",
    "4-3-2020",
    "2020/03/04",
    " 2020-03-04\r\n",
    "04/03/2020",
    "2020-03/04",
    "31-02-2020",
    "03-25-2020",
    "0999-01-01",
    "1000-01-01",
    "2020-03",
    "2020-03-04T00",
    "1-1-1970",
]
MONTH_TEXTS = [
    None,
    "",
    " ",
    "2020-1",
    "2020-13",
    "2020-00",
    "2020-06\n",
    " 2020-06",
    "２０２０-06",
    "0000-01",
    "1976-12",
    "1977-01",
    "2021-03",
    "2022-09",
    "2023-02",
    "2026-01",
    "2050-12",
    "2051-01",
]
QUOTE_HEADER = "Date,Price,Open,High,Low"
QUOTE_FILES = [
    None,
    "",
    "\ufeff",
    "\n" + QUOTE_HEADER,
    QUOTE_HEADER,
    '"Date,Price,Open,High,Low\n1,2,3,4,5',
    "Date, Price,Open,High,Low\n1-1-2020,300,,,",
    f'\ufeff{QUOTE_HEADER},Price\r\n1-1-2020,"1,300",1,2,3,4\r\n\r\n1-1-2020,"",,"a""b", x \r\n'
    '2-1-2020\n,\n \n1,2,3,4,5,6,7\n3-1-2020,"30\n3-1-2020,"""400""",,,\n4-1-2020,500,,,',
    f"{QUOTE_HEADER}\n1-1-2020,junk,,,\n5 - 1 - 2020,700,,,\n6-1-2020,{'8,' * 3000}\n",
    f'Low,High,Open,Price,Date,Vol.\n1,2,3,900,1-1-2020,"{"x," * 20000}"\n',
]
INDICATOR_FILES = [
    None,
    "",
    "\r\n2020-01-01,1",
    'observation_date,"FXMINR\n2020-01-01,1',
    "FXMINR\n1\n\n2,3",
    "observation_date,fxminr\n2020-01-01,1",
    "observation_date,,FXMRUP\n2020-03-04,,.\n2020-03-05",
    'FXMRUP,observation_date,FXMINR\n1,2020-03-04,"2,5"\n3,4-3-2020,4\n"",junk,""\n1,2,3,4\n"x',
    "observation_date,FXMINR\n2020-03-04,\n2020-03-04,7\n2031-01-01,1e999\n",
]


def write_edge_case_tables(output_dir, source_dir):
    """Copy the tables in ``source_dir``, injecting missing values and adding edge-case rows."""
    rng = random.Random(7)
    tables = {name: read_table_rows(source_dir, name) for name in SCHEMAS}
    _inject_missing_values(
        rng, tables["price_quotes"], ["quote_date", "price", "open_price"], [None]
    )
    _inject_missing_values(
        rng, tables["indicator_obs"], ["obs_value"], [None, NAN, 0.0]
    )
    _inject_missing_values(
        rng, tables["stored_panels"], PANEL_VALUES, [None, NAN, 0.0, -0.0, -2.5]
    )
    for name, rows in _make_edge_case_rows(rng).items():
        tables[name] += rows
    for name in ("forecast_requests", "model_scorecards"):
        tables[name] += rng.choices(tables[name], k=50)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, **tables)


def _inject_missing_values(rng, rows, columns, replacements):
    for row in rng.sample(rows, len(rows) // 20):
        row[rng.choice(columns)] = rng.choice(replacements)


def _make_edge_case_rows(rng):
    def random_id():
        return rng.randrange(-MAX_BIGINT_ID, MAX_BIGINT_ID)

    def random_arrival_time():
        return rng.choice([ARRIVAL_TIMESTAMP, LATE_TIMESTAMP])

    def make_quote(instrument_id, quote_date, price, received_at=None):
        other_prices = rng.choices(NUMBER_TEXTS, k=3)
        return (
            random_id(),
            instrument_id,
            quote_date,
            price,
            *other_prices,
            None,
            None,
            received_at or random_arrival_time(),
        )

    def make_panel_row(instrument_id, month_start, price):
        other_values = [rng.uniform(1, 9) for _ in PANEL_VALUES[1:]]
        return (
            random_id(),
            instrument_id,
            month_start,
            price,
            *other_values,
            random_arrival_time(),
        )

    def make_scorecard(instrument_id, run_no, name, val_mae):
        metrics = dict.fromkeys(SPLIT_METRICS, NAN) | {"val_mae": val_mae}
        return {
            "instrument_id": instrument_id,
            "run_no": run_no,
            "model_name": name,
            **metrics,
        }

    return {
        "instruments": [
            (instrument_id, "X", None, market_id)
            for instrument_id, market_id in {
                MAX_BIGINT_ID: -8,
                -1: None,
                -2: -7,
                -4: -8,
                -5: -8,
            }.items()
        ],
        "price_quotes": [
            *(
                make_quote(MAX_BIGINT_ID, text, price)
                for text in QUOTE_DATES
                for price in NUMBER_TEXTS
            ),
            *(make_quote(-1, f"{i + 1}-1-2020", "300") for i in range(9)),
            make_quote(-1, "10 - 1 - 2020", "300"),
            make_quote(-2, "1-1-1960", "300"),
            make_quote(-3, None, "300"),
            # Late-arriving rows disable date recovery for this instrument, removing its whole panel.
            make_quote(-4, "1 - 1 - 2020", "300", ARRIVAL_TIMESTAMP),
            *(make_quote(-4, "1-1-1960", "300", LATE_TIMESTAMP) for _ in range(9)),
            make_quote(-5, "1-1-2020", "300", LATE_TIMESTAMP),
        ],
        "indicator_obs": [
            *(
                (
                    random_id(),
                    -7,
                    name,
                    text,
                    rng.choice([None, NAN, -1.5, 4.0]),
                    random_arrival_time(),
                )
                for name in (
                    "cpi",
                    "usd_inr",
                    "usd_jpy",
                    "CPI",
                    "cpi ",
                    "",
                    "price_per_gram",
                )
                for text in OBSERVATION_DATES * 2
            ),
            *(
                (random_id(), -8, name, "2020-01-01", 3.0, ARRIVAL_TIMESTAMP)
                for name in PANEL_VALUES[1:5]
            ),
        ],
        "quote_files": [
            (random_id(), -1, "q.csv", random_arrival_time(), text)
            for text in QUOTE_FILES
        ],
        "indicator_files": [
            (random_id(), -7, name, "i.csv", random_arrival_time(), text)
            for name in ("usd_inr", "USD_INR")
            for text in INDICATOR_FILES
        ],
        "stored_panels": [
            *(
                make_panel_row(
                    MAX_BIGINT_ID, month(rng.randrange(48)), rng.uniform(40, 60)
                )
                for _ in range(900)
            ),
            *(make_panel_row(-1, month(i), rng.choice([None, NAN])) for i in range(20)),
            *(
                make_panel_row(-2, date(year, 1, 1), 5.0)
                for year in (1500, 1960, 2040, 2060)
            ),
            *(make_panel_row(-3, month(i), rng.choice([0.0, -0.0])) for i in range(12)),
            *(
                make_panel_row(-4, month(i), 50.0 + i if i < 16 else -1.0)
                for i in range(36)
            ),
            *(
                make_panel_row(-5, month(i), [100.0, 50.0, 24.0][i % 3])
                for i in range(18)
            ),
            # A late-arriving row with a lower ID nulls out a month, which deletes feature rows.
            *(
                (-100 - i, -6, month(i), *[9.0 + i] * 10, ARRIVAL_TIMESTAMP)
                for i in range(18)
            ),
            (-200, -6, month(15), *[None] * 10, LATE_TIMESTAMP),
        ],
        "model_scorecards": [
            *(
                make_scorecard(MAX_BIGINT_ID, -(2**31), name, 1.0)
                for name in ("ensemble", "forest", "naive")
            ),
            make_scorecard(-4, 1, "ensemble", 0.0),
            make_scorecard(-4, 1, "naive", 0.0),
            make_scorecard(-5, 1, "forest", 1.0),
            *(
                make_scorecard(-5, 2, name, NAN)
                for name in ("forest", "Forest", "it's \\ odd", "")
            ),
        ],
        "forecast_requests": [
            (random_id(), instrument_id, text, random_arrival_time())
            for instrument_id in (None, 2, MAX_BIGINT_ID, -1, -2, -4, -5, -99)
            for text in MONTH_TEXTS
        ],
    }
