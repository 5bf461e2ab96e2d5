"""A small test extract of data quality edge cases. All data, including malformed lines and profiles, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.sources import schemas
from holdfast.sources.schemas import DATE, DOUBLE, SCHEMAS, STRING, TIMESTAMP

CUSTOMER_IDS = range(1, 121)
SKEWED_CUSTOMER_ID = 7

DATES = [
    "2024-02-29",
    "2023-02-29",
    " 2024-01-01",
    "2024-1-1",
    "2024-01-01\n",
    "0000-01-01",
    "2021-03-15",
]
FLAGS = ["Yes", "No", "No", "yes", "Yes "]
TEXTS = {
    "contract_start_date": DATES,
    "contract_end_date": DATES,
    "account_tier": ["Gold", "gold", " Gold", "GOLD", "Silver"],
    "company_size": [
        "Large (>999)",
        "Medium [200-999]",
        "Größe 3",
        "it's ${small}",
        "back\\slash",
        "",
    ],
    "currency": [f"{letter}QQ" for letter in "ABCDEFGHIJKLMNÖ"] + ["～", "\U0001f600"],
    "onboarding_completed": [None],
    "executive_sponsor": ["Yes", "No"],
    "fiscal_quarter": [
        "Q1-2024",
        "Q4-2023",
        "Q3-2025",
        "Q2-2025",
        "2023-Q3",
        "Q5-2024",
        "q1-2024",
        "Q1-2024\n",
    ],
    "snapshot_month": [
        "2024-01",
        "2024-07",
        "2024-12",
        "2025-01",
        "2025-09",
        "2025-13",
        "2025-1",
        "2023-12",
    ],
    "transaction_type": ["Renewal", "renewal", "Credit, goodwill"],
    "payment_status": ["Paid", "Paid", "Paid ", "Declined"],
    "sentiment": ["Positive", "Negative", "negative", "Mixed"],
    "resolution_status": ["Open", "OPEN", "Settled"],
    "notes": [
        'a "quote", b',
        "two\nlines",
        "cr\r\nlf",
        "lone\rreturn",
        "ends in \\",
        " padded ",
        "",
        "é😀" * 9000,
    ],
    **dict.fromkeys(
        ["auto_renewal", "sla_breached", "escalated_to_manager", "follow_up_required"],
        FLAGS,
    ),
}
NON_NULLABLE_COLUMNS = {
    "loaded_at",
    "event_at",
    "requested_at",
    "received_at",
    "written_at",
    "model_name",
}

VALID_LINE_TEMPLATE = "{id},7,2025-01-31,Q1-2025,Renewal,10.50,-3,0,,12,Yes,{status}"
LINES = [
    "\ufefftransaction_id,customer_id",
    '"transaction_id","customer_id","c","d","e","f","g","h","i","j","k","l"',
    "",
    "\r",
    " ",
    VALID_LINE_TEMPLATE.format(id=3, status="Paid\r"),
    VALID_LINE_TEMPLATE.format(id=3, status="Declined"),
    VALID_LINE_TEMPLATE.format(id="\ufeff5", status='"In ""Dispute"", again"'),
    VALID_LINE_TEMPLATE.format(id=900001, status='""'),
    VALID_LINE_TEMPLATE.format(id='"900001"', status=" Paid "),
    VALID_LINE_TEMPLATE.format(id=900002, status='"' + "long, " * 5000 + '"'),
    *(
        VALID_LINE_TEMPLATE.format(id=9, status=status)
        for status in ('"open', 'mid"dle', '"closed"early', "Paid,extra")
    ),
    *(
        VALID_LINE_TEMPLATE.format(id=value, status="Paid")
        for value in ("", "-1", "1" * 19, "١٢", " 9", "9.0")
    ),
    *(
        VALID_LINE_TEMPLATE.format(id=9, status="").replace("10.50", value)
        for value in ("1e3", "1.", ".5", "+1", "NaN", "-0.25")
    ),
    *(
        VALID_LINE_TEMPLATE.format(id=11, status="").replace("2025-01-31", value)
        for value in ("2025-02-30", "2025-1-31", "")
    ),
    "9,7",
]

PROFILE = {
    "customer_id": 7,
    "account_context": {
        "industry": 'Café "No. 9"',
        "country": "Ilm",
        "plan_type": "Grove",
        "tenure_months": 10,
    },
    "churn_prediction": {
        "probability": 0.6045,
        "risk_level": "High",
        "renewal_probability_crm": None,
    },
    "revenue_forecast": {
        "predicted_next_quarter_usd": 2000.5,
        "current_acv_usd": 24000,
        "revenue_at_risk_usd": 1209.3,
    },
    "segmentation": {
        "cluster_id": 2,
        "cluster_label": "Cohort 5000",
        "extra": {"deep": [[-77.5, True, 1e6]]},
    },
    "intelligence_scores": {"risk_score": None},
    "top_churn_drivers": [
        {
            "feature": "x1",
            "value": 5,
            "shap_value": -5.0,
            "direction": "reduces_churn_risk",
        }
    ],
}
WRONG_TYPES = {
    "account_context": {"industry": 5, "country": ["x"], "tenure_months": 10.5},
    "churn_prediction": {"probability": "0.5", "risk_level": True},
    "segmentation": {"cluster_id": 2.0, "cluster_size": True},
    "intelligence_scores": [1],
    "top_churn_drivers": {"feature": "x"},
}
PROFILES = [
    json.dumps(PROFILE),
    "\n " + json.dumps(PROFILE, indent=2, ensure_ascii=False) + "\n",
    json.dumps(PROFILE | WRONG_TYPES),
    json.dumps(
        PROFILE
        | {
            "revenue_forecast": {
                "predicted_next_quarter_usd": -120.5,
                "revenue_at_risk_usd": 0,
            }
        }
    ),
    json.dumps(
        PROFILE
        | {
            "revenue_forecast": {
                "predicted_next_quarter_usd": 10,
                "revenue_at_risk_usd": 99999,
            }
        }
    ),
    json.dumps(
        PROFILE
        | {
            "account_context": {},
            "segmentation": None,
            "top_churn_drivers": [],
            "note": "\\" * 9001,
        }
    ),
    json.dumps(PROFILE)[:-20],
    json.dumps(PROFILE) + " trailing",
    '{"a": 1}, {"b": 2}',
    '{"a": 1}]',
    "[{}]",
    "{'a': 1}",
    "{}",
    "null",
    "",
    None,
]
BRIEFING_TEXTS = [
    " \n$24,000 a year is $2k a month or $6,000.00 a quarter; $24k again.\t\r\n",
    "$40kg, $, and USD 5,400 but $3m, $1,200.50USD and $5000",
    "filler " * 5000 + "$77,777.",
    "No amounts at all.",
    None,
]


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    customers = _generate_rows(rng, schemas.CUSTOMERS, 180)
    for index, row in enumerate(customers):
        row["customer_id"] = (
            CUSTOMER_IDS[index] if index < len(CUSTOMER_IDS) else SKEWED_CUSTOMER_ID
        )
        row["churn"] = int(rng.random() < 0.3)
        row["renewal_probability"] = rng.choice([0.1, 0.4, 0.5, 0.7, 0.9, None])
        row["nps_score"] = None
    customers += [
        row | {"source_row": 1000 + index} for index, row in enumerate(customers[:8])
    ]

    tables = {schemas.CUSTOMERS: customers}
    for name in schemas.DIMENSION_TABLES:
        tables[name] = [
            row | {schemas.TABLE_KEYS[name]: rng.randrange(8)}
            for row in _generate_rows(rng, name, 14)
        ]
    for name in (*schemas.ACTIVITY_TABLES, schemas.SCORE_REQUESTS):
        rows = _generate_rows(rng, name, 600)
        tables[name] = rows + rows[:30] + [rows[0]] * 300
    tables[schemas.TRANSACTIONS] += _generate_rows(rng, schemas.TRANSACTIONS, 20)
    tables[schemas.POSTING_LINES] = [
        {
            "line_id": index,
            "file_name": f"file{index % 3}",
            "received_at": _day_to_timestamp(800 - index % 3),
            "raw_line": line,
        }
        for index, line in enumerate(LINES)
    ]
    tables[schemas.BRIEFINGS] = [
        row
        | {
            "customer_id": index % 9,
            "finish_reason": rng.choice(["STOP", "MAX_TOKENS", None]),
        }
        | {
            "profile_json": PROFILES[index % len(PROFILES)],
            "briefing_text": BRIEFING_TEXTS[index // len(PROFILES)],
        }
        for index, row in enumerate(
            _generate_rows(rng, schemas.BRIEFINGS, len(PROFILES) * len(BRIEFING_TEXTS))
        )
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Disable Parquet statistics: they exclude NaN, so DuckDB would assume the column contains none.
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])),
        path,
        write_statistics=False,
    )


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _generate_rows(rng: random.Random, table_name: str, count: int) -> list[dict]:
    """Generate random rows whose first column is a sequential id starting at 1."""
    id_field, *fields = SCHEMAS[table_name]
    return [
        {
            id_field.name: n + 1,
            **{f.name: _generate_value(rng, f.name, f.dataType) for f in fields},
        }
        for n in range(count)
    ]


def _generate_value(rng: random.Random, column: str, data_type):
    if column not in NON_NULLABLE_COLUMNS and rng.random() < 0.1:
        return float("nan") if data_type == DOUBLE and rng.random() < 0.5 else None
    if column == "customer_id":
        return SKEWED_CUSTOMER_ID if rng.random() < 0.35 else rng.randrange(10, 130)
    if data_type == STRING:
        return rng.choice(TEXTS.get(column, ["alpha", "beta", "Beta", "gamma ray"]))
    if data_type == TIMESTAMP:
        # Put about half of the timestamps on a month boundary: midnight on the 1st or one microsecond earlier.
        timestamp = _day_to_timestamp(rng.randrange(760))
        return (
            timestamp.replace(day=1) - timedelta(microseconds=rng.randrange(2))
            if rng.random() < 0.5
            else timestamp
        )
    if data_type == DATE:
        return _day_to_timestamp(rng.randrange(760)).date()
    if data_type == DOUBLE:
        # Multiples of 0.25 are exact in floating point, so sums do not depend on row order.
        return 0.0 if rng.random() < 0.1 else rng.randrange(-20, 400) / 4
    return rng.randrange(10)


def _day_to_timestamp(day_offset: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)
