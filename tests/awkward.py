"""Small test tables covering as many edge cases as possible. All data, including the malformed CSV, is synthetic.

Values are drawn from small pools, so ties, duplicates, nulls, orphan rows and boundary dates are common. Foreign
keys are skewed: one account and one subscription each hold a third of the child rows.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, time, timedelta

from holdfast.sources.schemas import (
    BUSINESS_TABLES,
    DATE,
    FLAG,
    NUMBER,
    SCHEMAS,
    TIMESTAMP,
    WHOLE,
)

TEXT_VALUES = {
    "account_name": [
        "Plain",
        'Quote "and", comma',
        " padded ",
        "back\\slash",
        "使いにくい",
        "",
    ],
    "industry": ["FinTech", "fintech", "EdTech", ""],
    "country": ["NA", "US", "us"],
    "referral_source": ["organic", "ads", " ADS ", "billboard"],
    "plan_tier": ["Basic", "Pro", "Enterprise", "pRO", "Pro "],
    "billing_frequency": ["monthly", "annual", "ANNUAL", "annual\t"],
    "feature_name": [
        "board_view",
        "BOARD_VIEW",
        "board_view ",
        "inbox.edit",
        "report`s",
        "",
    ],
    "priority": ["low", "medium", "high", "urgent", "HIGH", "urgent "],
    "reason_code": ["budget", "pricing", "support", "unknown", "unKnown", "Budget"],
    "feedback_text": [
        "too expensive",
        "missing features",
        "Too Expensive",
        "",
        " ",
        'a,\n"b"',
        "Ａ",
        "😀",
    ],
}
NUMERIC_VALUES = {
    "seats": [1, 9, 10, 49, 50, 4000],
    "mrr_amount": [-20, 0, 10, 10, 50, 100],
    "arr_amount": [0, 120, 600, 7],
    "satisfaction_score": [0.0, 2.0, 3.0, 4.0, 4.0, 5.0, 5.0, 10.0],
    "usage_duration_secs": [-300, 0, 1, 63, 64, 2**53 - 1],
}
DEFAULT_VALUES_BY_TYPE = {
    FLAG: [True, False],
    WHOLE: [0, 1, 2, 7],
    NUMBER: [0.0, 0.25, 1.5, 7.75, 99.0],
}
BOUNDARY_DATES = [
    "2023-01-31",
    "2024-02-29",
    "2024-06-30",
    "2024-10-02",
    "2024-11-01",
    "2024-12-01",
    "2024-12-31",
]
DAY_OFFSETS = [
    0,
    0,
    0,
    1,
    -1,
    6,
    7,
    -13,
    -14,
    -15,
    29,
    -29,
    30,
    -30,
    31,
    -59,
    -60,
    -61,
    -90,
    -91,
]
EXTRACT_DATES = [
    date(2024, 8, 1),
    date(2024, 10, 2),
    date(2024, 10, 31),
    date(2024, 12, 1),
]
BAD_FIELDS = [
    *[
        "2025-02-30",
        "2025-1-5",
        "1e3",
        "+1",
        " 1",
        "1.",
        ".5",
        "1234567890123456789",
        "yes",
        "t",
    ],
    *[
        'a"b',
        '"open',
        '"a"b',
        "2025-01-01 24:00:00",
        "2025-01-01T10:00:00",
        "１２",
        "1\n",
        "a\rb",
        "NaN",
    ],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    accounts = generator.rows("accounts", 40)
    subscriptions = generator.rows("subscriptions", 150)
    usage = [
        generator.row("feature_usage", generator.randrange(400)) for _ in range(900)
    ]
    return {
        "accounts": accounts,
        "subscriptions": subscriptions,
        "feature_usage": generator.with_copies(usage),
        "support_tickets": generator.with_copies(
            generator.rows("support_tickets", 300)
        ),
        "churn_events": generator.rows("churn_events", 120),
        "account_extracts": generator.extracts("accounts", accounts),
        "subscription_extracts": generator.extracts("subscriptions", subscriptions),
        "csv_lines": generator.csv_lines(),
    }


class _DataGenerator(random.Random):
    def value(self, table: str, column: str) -> object:
        data_type = SCHEMAS[table][column].dataType
        if self.random() < (0.45 if column == "end_date" else 0.1):
            return None
        if column in ("account_id", "subscription_id"):
            max_id = {"account_id": 43, "subscription_id": 155}[column]
            return (
                f"{column[0]}{5 if self.random() < 1 / 3 else self.randint(3, max_id)}"
            )
        if column in TEXT_VALUES or column in NUMERIC_VALUES:
            return self.choice({**TEXT_VALUES, **NUMERIC_VALUES}[column])
        if data_type in (DATE, TIMESTAMP):
            day = date.fromisoformat(self.choice(BOUNDARY_DATES)) + timedelta(
                self.choice(DAY_OFFSETS)
            )
            return (
                day
                if data_type == DATE
                else datetime.combine(day, time(self.choice([0, 23]), 30), UTC)
            )
        return self.choice(DEFAULT_VALUES_BY_TYPE[data_type])

    def row(self, table: str, row_id: int) -> dict:
        key_col, *value_cols = SCHEMAS[table].names
        return {
            key_col: f"{key_col[0]}{row_id}",
            **{column: self.value(table, column) for column in value_cols},
        }

    def rows(self, table: str, count: int) -> list[dict]:
        return [self.row(table, row_id) for row_id in range(count)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.sample(rows, len(rows) // 10) + [rows[0]] * 30
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def extracts(self, table: str, rows: list[dict]) -> list[dict]:
        extract_rows = []
        for row in [*rows, self.row(table, 999)]:
            column = self.choice(SCHEMAS[table].names[1:])
            versions = [row, row, {**row, column: self.value(table, column)}]
            extract_dates = [day for day in EXTRACT_DATES if self.random() < 0.8]
            extract_rows += [
                {**self.choice(versions), "extract_date": day} for day in extract_dates
            ]
        return self.with_copies(extract_rows)

    def csv_lines(self) -> list[dict]:
        lines = [("invoices", "stray.csv", "i1,12")]
        for table, schema in BUSINESS_TABLES.items():
            for file_name in (f"{table}_0.csv", f"{table}_1.csv"):
                records = [
                    self.csv_line(self.row(table, self.randrange(40)))
                    for _ in range(80)
                ]
                file_lines = [",".join(schema.names), *records, "", records[0]]
                lines += [(table, file_name, line) for line in file_lines]
        return [
            dict(zip(SCHEMAS["csv_lines"].names, (line_id, *line)))
            for line_id, line in enumerate(lines)
        ]

    def csv_line(self, row: dict) -> str:
        fields = []
        for value in row.values():
            text = "" if value is None else str(value).removesuffix("+00:00")
            text = (
                text.upper()
                if isinstance(value, bool) and self.random() < 0.3
                else text
            )
            is_quoted = any(char in text for char in ',"\n') or self.random() < 0.05
            fields.append('"' + text.replace('"', '""') + '"' if is_quoted else text)
        if self.random() < 0.3:
            index = self.randrange(len(fields))
            fields[index : index + 1] = self.choice(
                [[], ["", ""], [""], *[[field] for field in BAD_FIELDS]]
            )
        return ",".join(fields)
