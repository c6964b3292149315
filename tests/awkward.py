"""Synthetic, deliberately corrupted input tables that satisfy only the feeds' guarantees.

Values come from small pools, so ties, duplicate keys, hot keys and ids shared by both systems are
common. Batches arrive out of order, share ingestion timestamps and fall outside the usual dates.
"""

import datetime as dt
import itertools
import random
from decimal import Decimal

from loanloom.plans.feeds import SOURCES
from loanloom.sources.schemas import INPUT_TABLES

_BAD_IDS = [
    None,
    None,
    "",
    " ",
    "UNKNOWN",
    "acc-001",
    "CUST-００１",
    "L-A-0001\n",
    'x,"y"\r\nz',
]
_LOAN_IDS = [f"L-A-{n:04d}" for n in range(40)]
_FACILITY_IDS = [f"F-B-{n:04d}" for n in range(30)]
_ACCOUNTS = [f"ACC-{n:03d}" for n in range(60)] + ["ACC-001"] * 20 + _BAD_IDS
_CUSTOMERS = (
    [f"CUST-{n:03d}" for n in range(45)] + ["CUST-001"] * 10 + [" CUST-002 ", *_BAD_IDS]
)
_STARTS = [
    "2023-02-28",
    "2024-01-31",
    "2024-02-29",
    "2025-01-01",
    "2025-02-15",
    "2025-03-31",
] * 4
_DATES = [
    *map(dt.date.fromisoformat, [*_STARTS, "1500-03-01", "2025-07-01", "9000-01-01"]),
    None,
]
_USUAL_AMOUNTS = ["100", "100", "250.55", "999.99", "5000"] * 5
_AMOUNTS = [
    *map(Decimal, [*_USUAL_AMOUNTS, "0", "-40.01", "99999999999.99"]),
    None,
    None,
]
_RATES = [*map(Decimal, ["0.05", "0.1234", "0.25"] * 6 + ["0.0499", "0.2501"]), None]
_TERMS = [12, 24, 36, 48, 60] * 4 + [0, -12, None]
_OTHER_PRODUCTS = ["TERM_LOAN", "REVOLVER", "revolver", "TERM_LOAN ", "", None]
_NAMES = [
    *[
        "Acme, Inc.",
        "ACME Inc",
        "Acne Inc",
        " Acne Ink ",
        "Ácme Inc",
        "Acme \U0001f69a Inc",
    ],
    *[
        'The "Big" One',
        "Back\\slash",
        "\tTab Ltd",
        "No-break\N{NO-BREAK SPACE}",
        "#1 Foods",
    ],
    *["Long " * 90, "Long " * 45 + "x" + "Long " * 45, "a", "b", "ab", ".,", "", None],
]
_SECTORS = ["Farming"] * 4 + ["Software"] * 3 + [" Farming", "farming", "", None]
_NATIONS = ["US"] * 9 + [" US", "XA", "us", "ZZ", "", None]
_STATES = ["AA"] * 6 + ["BB"] * 3 + ["AA  ", "QQ", "", None]

_BATCH_DATES = [
    dt.date.fromisoformat(text)
    for text in (
        *[
            "2024-11-30",
            "2025-01-01",
            "2025-01-02",
            "2025-01-31",
            "2025-02-01",
            "2025-03-31",
        ],
        *[
            "2025-04-01",
            "2025-05-31",
            "2025-06-01",
            "2025-06-15",
            "2025-06-30",
            "2025-07-02",
        ],
    )
]

_DATE_TEXTS = ["2024-02-29", "2025-01-15", "2025-01-16"] * 6 + [
    *[
        "2025-02-29",
        "2025-1-5",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "20250115",
        "",
    ],
]
_NUMBER_TEXTS = ["1", "2.5", "0.10", "7"] * 14 + [
    *[
        "-0.00005",
        "1.005",
        "9.99995",
        "9999999999999.995",
        "000000000000000000002",
        "-0",
        "",
    ],
    *["1e3", "+1", "1.", ".5", "１", "1 000", "NaN", "1\t"],
]
_INTEGER_TEXTS = ["12", "36"] * 10 + [
    "-1",
    "007",
    "2147483647",
    "2147483648",
    "12.0",
    "x",
    "",
]

_VALUE_POOLS = {
    "account_id": _ACCOUNTS,
    "customer_id": _CUSTOMERS,
    "origination_date": _DATES,
    "loan_amount": _AMOUNTS,
    "exposure_amount": _AMOUNTS,
    "utilized_amount": _AMOUNTS,
    "interest_rate": _RATES,
    "term_months": _TERMS,
    "customer_name": _NAMES,
    "customer_industry": _SECTORS,
    "customer_country_cd": _NATIONS,
    "customer_state_cd": _STATES,
    "customer_country_name": ["Homeland", None],
    "customer_state_name": ["Alpha", None],
    "batch_date": [dt.date(2024, 12, 30), dt.date(2025, 8, 1), None],
    "ingestion_ts": [dt.datetime(2024, 12, 30, 22, 0, 0, 123456), None],
    "loan_id": _LOAN_IDS * 2 + _LOAN_IDS[:1] * 15 + _FACILITY_IDS[:4] + _BAD_IDS,
    "facility_id": _FACILITY_IDS * 2
    + _FACILITY_IDS[:1] * 15
    + _LOAN_IDS[:8]
    + _BAD_IDS,
    "loan_product": ["TERM_LOAN"] * 30 + _OTHER_PRODUCTS,
    "product_type": ["REVOLVER"] * 30 + ["TERM_LOAN"] * 4 + _OTHER_PRODUCTS,
    "contract_no": [f"{pad}C-{n}" for n in range(80) for pad in ("", " ")] + _BAD_IDS,
    "acct_ref": _ACCOUNTS,
    "lessee_ref": _CUSTOMERS,
    "start_dt": [f"{text.replace('-', '')} " for text in _DATE_TEXTS]
    + ["2025-01-15", None],
    "financed": [*_NUMBER_TEXTS, "5\n", None],
    "annual_rate": [*_NUMBER_TEXTS, None],
    "tenor": [*_INTEGER_TEXTS, None],
}
_VALUE_POOLS |= {
    source_column: _VALUE_POOLS[canonical_column]
    for source in SOURCES
    for source_column, canonical_column in source.mapping.renames.items()
    if source_column not in _VALUE_POOLS
}


def _rows(rng: random.Random, table: str, count: int) -> list[dict]:
    columns = [name for name in INPUT_TABLES[table].names if name in _VALUE_POOLS]
    return [
        {name: rng.choice(_VALUE_POOLS[name]) for name in columns} for _ in range(count)
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _feed(rng: random.Random, table: str, count: int) -> list[dict]:
    times = [dt.datetime.combine(day, dt.time(22)) for day in _BATCH_DATES]
    batches = [
        (
            day,
            rng.choice([times[n]] * 6 + times[n : n + 3])
            + dt.timedelta(microseconds=delay),
        )
        for n, day in enumerate(_BATCH_DATES)
        for delay in rng.sample([0, 0, 1, 7_200_000_000], rng.choice([1, 1, 2]))
    ]
    rows = _rows(rng, table, count)
    for record_id, row in enumerate(rows):
        row["record_id"] = record_id
        row["batch_date"], row["ingestion_ts"] = rng.choice(batches)
    return _with_duplicates(rng, rows)


def _generate_csv_line(rng: random.Random, fields) -> str:
    type_pools = {
        "date": _DATE_TEXTS,
        "decimal": _NUMBER_TEXTS,
        "integer": _INTEGER_TEXTS,
    }
    values = []
    for field in fields:
        value = (
            rng.choice(
                type_pools.get(field.dataType.typeName()) or _VALUE_POOLS[field.name]
            )
            or ""
        )
        value = " ".join(value.splitlines())
        quoted = '"' + value.replace('"', '""') + '"'
        values.append(
            rng.choice([value] * 30 + [quoted] * 30 + [f" {value} ", f" {quoted}"])
        )
    line = ",".join(values)
    return rng.choice([line] * 25 + [f"{line},", line[:12], f'"{line}', "", "  ", "\t"])


def _generate_landed_lines(rng: random.Random) -> list[dict]:
    lines = []
    line_ids = iter(rng.sample(range(10_000), 10_000))
    for source, (file_index, day) in itertools.product(
        SOURCES, enumerate(_BATCH_DATES[1:6])
    ):
        header = ",".join(source.fields.names)
        header = [header, f"\ufeff{header.upper()} ", f" \ufeff{header}", None, header][
            file_index
        ]
        csv_lines = [
            _generate_csv_line(rng, source.fields)
            for _ in range(0 if file_index == 4 else 40)
        ]
        file_metadata = {
            "feed": source.csv_folder,
            "file_name": f"{file_index}.csv",
            "batch_date": day,
        }
        lines += [
            {
                **file_metadata,
                "line_id": next(line_ids),
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(
                [header, *csv_lines, *csv_lines[:3]], start=1
            )
            if text is not None
        ]
    return [*lines, lines[0] | {"line_id": next(line_ids), "feed": "unheard_of"}]


def _to_rolling_file_lines(lines: list[dict]) -> list[dict]:
    """Represent the landed files as successive versions of one rolling file per feed."""
    return [
        line
        | {
            "path": "{feed}/{feed}.csv".format(**line),
            "dropped_ts": dt.datetime.combine(line["batch_date"], dt.time(22)),
        }
        for line in lines
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    countries = [("US", "Homeland", "AA", "Alpha"), ("XA", "Abroad", "BB", "Beta")]
    states = [*countries, ("ZZ", "Unlisted", "AA", " Other Alpha")]
    columns = INPUT_TABLES["country_state_ref"].names
    return {
        **{
            name: _feed(rng, name, 300)
            for name in INPUT_TABLES
            if name.endswith("_feed")
        },
        **{
            n: _with_duplicates(rng, _rows(rng, n, 70))
            for n in INPUT_TABLES
            if n.startswith("prior_")
        },
        "landed_lines": (lines := _generate_landed_lines(rng)),
        "dropped_lines": _to_rolling_file_lines(lines),
        "country_ref": [
            dict(zip(columns, country, strict=True)) for country in countries
        ],
        "country_state_ref": [
            dict(zip(columns, state, strict=True)) for state in states
        ],
    }
