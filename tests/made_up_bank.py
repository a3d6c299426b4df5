"""A small synthetic bank dataset for tests, including malformed lines.

Values are drawn from short lists so that ties, duplicates and gaps are common. The data is skewed:
one customer accounts for a third of the rows.
"""

import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from creditcue.schema import (
    CODE_COLUMNS,
    PRODUCT_FLAGS,
    SNAPSHOT_COLUMNS,
    TABLE_SCHEMAS,
)

HOT_CUSTOMER_ID = 7
NAN = float("nan")
MONTHS = [
    "2014-12",
    "2015-01",
    "2015-06",
    "2015-09",
    "2015-12",
    "2016-01",
    "2016-02",
    "2016-03",
]
OPEN_DATES = [None, date(1970, 1, 1), date(2012, 2, 29)]
AGES = [
    None,
    " NA",
    "N A",
    "?",
    "",
    "1e2",
    "NaN",
    "7.",
    "٤٢",
    "-1",
    " 18",
    "27",
    "2 7.0",
    "27.5",
]
AGES += ["30", "45\n", "52", "65", "70", "99.9", "100"]
# U+FF5E sorts before U+1F3E6 by code point, but after it in UTF-16.
CODES = [
    None,
    None,
    None,
    "",
    " \t",
    "A",
    "a",
    " A",
    "B\u3000",
    "\x1cB",
    "\uff5e",
    "\U0001f3e6",
]
SPECIAL_CODES = {
    "customer_type": [
        None,
        None,
        "1",
        "01",
        "1.0",
        " 1 0",
        "2.50",
        "2.5",
        "-0.0",
        "P",
        "1.",
        ".5",
    ],
    "staff_flag": [None, "S", " S", "s", "A", "N"],
    "area_name": [
        None,
        None,
        "",
        'Old, "Town"',
        "St.\\",
        "Two\r\nLines",
        "雾区",
        "NA",
        "x" * 300,
    ],
}


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Append rows to the Parquet tables in ``data_dir``, creating any missing table as empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name not in tables and table_dir.exists():
            continue
        table_dir.mkdir(parents=True, exist_ok=True)
        for file_index in range(files):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[file_index::files], to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, keyed by table name."""
    rng = random.Random(seed)
    train_rows = [
        _generate_snapshot(rng, 3 * n, 60, [*MONTHS, "2016-03", "2016-04"])
        for n in range(420)
    ]
    test_rows = [
        _generate_snapshot(rng, n, 80, ["2016-03"] + 3 * ["2016-04"]) for n in range(90)
    ]
    labelled_ids = rng.sample([row["row_id"] for row in train_rows], 390) + [1, 4, 5000]
    impressions = [_generate_impression(rng, n) for n in range(300)]
    return {
        "train_profile": train_rows,
        "test_profile": test_rows,
        "train_label": [
            {"row_id": n, "label": rng.choice([0, 0, 1, None])} for n in labelled_ids
        ],
        "train_log": [_generate_holdings(rng, 65, [*MONTHS, None]) for _ in range(150)]
        * 2,
        "test_log": [
            _generate_holdings(rng, 70, [*MONTHS[4:], "2016-04", None])
            for _ in range(60)
        ],
        "delivery_lines": _generate_delivery_lines(rng),
        "offer_impressions": impressions + rng.choices(impressions, k=60),
        "campaign_scores": [
            _generate_score(rng, n, rng.choice(train_rows)) for n in range(400)
        ],
    }


def _generate_customer_id(rng: random.Random, num_customers: int) -> int:
    return HOT_CUSTOMER_ID if rng.random() < 1 / 3 else rng.randrange(-2, num_customers)


def _generate_snapshot(
    rng: random.Random, row_id: int, num_customers: int, months: list[str]
) -> dict:
    return {
        "row_id": row_id,
        "customer_id": _generate_customer_id(rng, num_customers),
        "open_date": rng.choice(OPEN_DATES),
        "period": rng.choice(months),
        "age": rng.choice(AGES),
        "account_age": rng.choice(AGES),
        **{name: rng.choice(SPECIAL_CODES.get(name, CODES)) for name in CODE_COLUMNS},
        "birthplace": None,
        "new_customer_index": rng.choice([None, 0, 1]),
        "customer_level": rng.choice([None, -1, 2, 10]),
        "activity_index": rng.choice([None, 0, 1]),
        "remark": rng.choice([None, "", 'said "no",\nthen left', "\\", " #1 "]),
        "mailing_wave": rng.choice([None, "first"]),
    }


def _generate_holdings(rng: random.Random, num_customers: int, months: list) -> dict:
    flags = {
        flag: rng.choice([None, 0, 0, 1])
        for flag in (*PRODUCT_FLAGS, "has_legacy_plan")
    }
    key = {
        "customer_id": _generate_customer_id(rng, num_customers),
        "period": rng.choice(months),
    }
    return key | flags | {"has_funds": None, "has_current": 1}


def _generate_impression(rng: random.Random, impression_id: int) -> dict:
    shown_at = datetime(2016, 2, 27) + timedelta(hours=12 * rng.randrange(9))
    return {
        "impression_id": impression_id,
        "customer_id": rng.choice([None, _generate_customer_id(rng, 90)]),
        "shown_at": rng.choice(
            [None, shown_at, shown_at, shown_at - timedelta(microseconds=1)]
        ),
        "offer_code": rng.choice(
            [None, "", "hot", "hot", "hot ", f"rare{impression_id}"]
        ),
        "placement": rng.choice([None, "app", "App", " app"]),
        "click": rng.choice([None, NAN, -1.0, 0.0, 0.0, 0.5, 1.0, 3.0]),
    }


def _generate_score(rng: random.Random, score_id: int, snapshot: dict) -> dict:
    period = rng.choice([snapshot["period"], "2016-02"])
    return {
        "score_id": score_id,
        "customer_id": snapshot["customer_id"],
        "open_date": snapshot["open_date"],
        "period": period,
        "fold": rng.choice([None, 0, 0, 1, 4]),
        "score": rng.choice(
            [None, NAN, -1.0, 1.5, 0.0, 1.0, 1e-300, 0.4, 0.4, rng.random()]
        ),
        "label": 0 if period == "2015-01" else rng.choice([None, 0, 0, 1]),
    }


def _generate_delivery_lines(rng: random.Random) -> list[dict]:
    log_headers = [
        "customer_id,period,has_tax,has_home",
        '\ufeff"has_tax",customer_id,has_legacy_plan,has_tax\r',
        "has_home,Period, has_tax,customer_id",
        "period,has_tax,has_funds,has_home",
        'customer_id,"period,has_tax,has_home',
    ]
    files = {(9, "profile"): ["\r", "only a header"], (8, "label"): ["label", "1"]}
    for delivery_id, log_header in enumerate(log_headers):
        num_rows = 80 if delivery_id == 0 else 25
        header = ",".join(SNAPSHOT_COLUMNS)
        labels = rng.choices(
            ["0", "1", "1\r", "NA", " 1", "1\r\r", '"0"'], k=num_rows + delivery_id
        )
        files[delivery_id, "profile"] = ["", f"\ufeff{header}", header]
        files[delivery_id, "profile"] += [
            _generate_profile_line(rng) for _ in range(num_rows)
        ]
        files[delivery_id, "label"] = ["label", "\r", *labels]
        files[delivery_id, "log"] = ["\r", log_header, log_header, ""]
        files[delivery_id, "log"] += [_generate_log_line(rng) for _ in range(num_rows)]
    # Interleave the files so that line IDs within each file are non-contiguous.
    lines = sorted(
        (n, key, text) for key, texts in files.items() for n, text in enumerate(texts)
    )
    return [
        {
            "line_id": line_id,
            "delivery_id": delivery_id,
            "file_kind": kind,
            "line_text": text,
        }
        for line_id, (_, (delivery_id, kind), text) in enumerate(lines)
    ]


def _generate_profile_line(rng: random.Random) -> str:
    key_fields = [
        rng.choice(["12", '"007"', "9" * 18] * 4 + ["", "9" * 19, "-1", " 5", "１２"]),
        rng.choice(
            ["", '""', "2012-02-29"] * 4 + ["2013-02-29", "2013-1-01", "2013-01-01 "]
        ),
        rng.choice(
            ["2015-01", '"2016-12"'] * 6 + ["", "2015-13", "2015-00", "2015-01-01"]
        ),
    ]
    middle_fields = rng.choices(
        ["", '""', " 4 ", '"a,b"', '"""q"""', '""""', "\\", '","'], k=19
    )
    malformed_fields = ['"open', 'mid"dle', '"a"b', "x,y", ' "a"']
    last_field = rng.choice(["x", "", "x\r", '"y"\r'] * 4 + malformed_fields)
    return ",".join(
        [*key_fields, *middle_fields, last_field][: rng.choice([23] * 9 + [22])]
    )


def _generate_log_line(rng: random.Random) -> str:
    fields = [
        rng.choice(["1", "0", '"1"', "12", ""]),
        rng.choice(["2015-02", '"2015-03"', "", "1", "2015-2"]),
        rng.choice(["0", "1", "", '""', "2"]),
        rng.choice(["0", "1", "", "1\r"] * 2 + ["01", '"1', "1,1"]),
    ]
    return ",".join(fields)
