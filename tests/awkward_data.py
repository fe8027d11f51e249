"""Generate a small edge-case dataset: nulls, NaN, infinities, ties, boundary values, duplicates and skewed keys.

All data is synthetic, including the malformed CSV lines and JSON payloads.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from swipewatch.functions.payloads import RECORD_KEYS
from swipewatch.sources import tables
from swipewatch.sources.landing import BATCH_FILES
from tests.support import append_rows

# A Sunday, one week before daylight saving time starts in the test session's time zone.
FIRST_DAY = date(2025, 3, 2)
START = datetime(2025, 3, 2)
WEEKS = 6

HOT_ID = 7
CUSTOMER_IDS = [*range(-2, 40), 2**63 - 1]
TERMINAL_IDS = [*range(-2, 150), -(2**63)]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

BAD_FIELDS = {
    "bigint": [
        "",
        '""',
        '"7"',
        "7.0",
        "7.00",
        "17.5",
        "+7",
        " 7",
        "007",
        "-1",
        "1e1",
        "9223372036854775808",
        "x",
    ],
    "double": [
        "",
        '"2.5"',
        '"2,5"',
        "1e2",
        "1E-2",
        "1e999",
        "NaN",
        ".5",
        "5.",
        "05",
        "-0.0",
        "2.5d",
        '"2.5',
    ],
    "timestamp_ntz": [
        "",
        "2025-02-30 10:00:00",
        "2025-03-09 02:30:00",
        "2025-03-09T10:00:00",
        "2025-03-09 25:00:00",
    ],
    "array<bigint>": [
        "",
        "[]",
        "[7]",
        '"[7,8]"',
        '"[8, 7, 8]"',
        "[7, 8]",
        "[99999999999999999999]",
        "7",
    ],
}
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    "{}",
    '{"transactions": []}',
    '{"transactions": null}',
    '{"transactions": "[]"}',
    '{"transactions": {}}',
    '{"transactions": []} x',
    '{"Transactions": []}',
    '{"transactions": [',
    "{'transactions': []}",
]
BAD_VALUES = [
    None,
    "3",
    "3.0",
    " 3",
    "0x3",
    "",
    "NaN",
    "1e999",
    "03",
    True,
    [3],
    {"a": 3},
    3.5,
    24,
    8,
    -1,
    0,
    1e30,
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def sometimes(self, default, alternatives: list, probability: float = 0.06):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def key(self, ids: list[int]) -> int:
        return self.sometimes(
            self.sometimes(self.random.choice(ids), [999]), [HOT_ID], 0.35
        )

    def terminal(self) -> int | None:
        return self.sometimes(self.key(TERMINAL_IDS[::9]), [None])

    def time(self) -> datetime:
        base_ts = START + timedelta(
            days=self.random.randrange(7 * WEEKS),
            hours=self.random.choice([0, 2, 2, 12, 23]),
        )
        return base_ts + timedelta(
            seconds=self.random.choice([0, 0, 300, 600, 600.000001, 901, 3599.5])
        )

    def amount(self) -> float | None:
        default = round(self.random.expovariate(1 / 90), 3)
        return self.sometimes(
            default,
            [*NON_FINITE_VALUES, -3.5, 0.0, 220.0, 220.01, 0.125, 1.015, 2.675],
            0.15,
        )

    def position(self) -> list[float | None]:
        grid_point = [float(self.random.randint(-12, 12)) for _ in "xy"]
        cluster_point = self.sometimes(
            [self.random.uniform(0, 4.9) for _ in "xy"], [[1.0, 1.0]], 0.3
        )
        outliers = [[1e18, -1e18], [1e18, 3.0], [4e9, 4e9], [400.0, -90.0]]
        position = self.sometimes(
            self.sometimes(grid_point, [cluster_point], 0.5), outliers
        )
        return [
            self.sometimes(coordinate, NON_FINITE_VALUES, 0.03)
            for coordinate in position
        ]

    def profile(self) -> dict:
        spending = [
            self.sometimes(value, [*NON_FINITE_VALUES, 0.0, -1.0])
            for value in (50.0, 20.0, self.random.uniform(0, 4))
        ]
        return dict(
            zip(tables.PROFILE_NUMERIC_COLUMNS, self.position() + spending, strict=True)
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def customers(self) -> list[dict]:
        valid_profile = dict(
            zip(
                tables.PROFILE_NUMERIC_COLUMNS, (0.0, 0.0, 40.0, 10.0, 1.5), strict=True
            )
        )
        return [
            {"customer_id": key, **(valid_profile if key == HOT_ID else self.profile())}
            for key in CUSTOMER_IDS
        ]

    def terminals(self) -> list[dict]:
        positions = {
            key: [3.0, 4.0] if key == HOT_ID else self.position()
            for key in TERMINAL_IDS
        }
        return [
            {"terminal_id": key, "x_terminal_id": x, "y_terminal_id": y}
            for key, (x, y) in positions.items()
        ]

    def transaction(self, transaction_id: int) -> dict:
        tx_time = self.time()
        week_offset = (tx_time - START) % timedelta(weeks=1)
        is_fraud = self.random.random() < (0.9 if tx_time.day % 10 == 3 else 0.15)
        return {
            "transaction_id": transaction_id,
            "tx_datetime": tx_time,
            "customer_id": self.key(CUSTOMER_IDS),
            "terminal_id": self.terminal(),
            "tx_amount": {11: 1e15, 12: 3e16}.get(transaction_id, self.amount()),
            "tx_time_seconds": self.sometimes(
                int(week_offset.total_seconds()), [None, 1]
            ),
            "tx_time_days": self.sometimes(week_offset.days, [None, 9]),
            "tx_fraud": self.sometimes(int(is_fraud), [None, 2, -1]),
            "tx_fraud_scenario": self.sometimes(
                self.random.randint(1, 3) * is_fraud, [None, 3, 9]
            ),
            "received_at": self.sometimes(
                tx_time, [self.time(), tx_time - week_offset + timedelta(weeks=1)], 0.2
            ),
        }

    def purchase(self, purchase_id: int) -> dict:
        return {
            "purchase_id": purchase_id,
            "start_date": FIRST_DAY + timedelta(weeks=self.random.choice([0, 1, 3])),
            "tx_time_days": self.sometimes(self.random.randrange(7), [-1, 9]),
            "second_of_day": self.sometimes(
                self.random.randrange(24) * 3600 + 1800,
                [None, -5, 0, 1, 86399, 86400],
                0.2,
            ),
            "customer_id": self.key(CUSTOMER_IDS),
            "terminal_id": self.terminal(),
            "tx_amount": self.amount(),
        }

    def update(self, update_id: int) -> dict:
        unchanged_profile = dict(
            zip(
                tables.PROFILE_NUMERIC_COLUMNS,
                (1.0, None, math.nan, 2.0, 1.0),
                strict=True,
            )
        )
        return {
            "update_id": update_id,
            "customer_id": self.key(CUSTOMER_IDS),
            "valid_from": self.sometimes(
                self.time(), [START + timedelta(days=7, hours=2)], 0.2
            ),
            "is_closed": self.random.random() < 0.2,
            **self.sometimes(self.profile(), [unchanged_profile], 0.4),
            "received_at": self.time(),
        }

    def report(self, report_id: int) -> dict:
        return {
            "report_id": report_id,
            "start_date": self.sometimes(
                FIRST_DAY + timedelta(self.random.choice([-57, -28, 0, 1, 14, 29, 33])),
                [None],
            ),
            "terminal_id": self.sometimes(self.terminal(), [None], 0.4),
            "customer_id": self.sometimes(self.key(CUSTOMER_IDS), [None], 0.3),
            "reported_at": self.time(),
        }

    def score(self, run_id: int, transaction_id: int) -> dict:
        default = round(self.random.random(), run_id)
        return {
            "transaction_id": transaction_id,
            "run_id": run_id,
            "split_name": self.sometimes(
                self.random.choice(["train", "valid"]), ["Valid"], 0.01
            ),
            "fraud_score": self.sometimes(
                default, [*NON_FINITE_VALUES, -1.0, 1.5, 0.0, 0.5, 1.0], 0.15
            ),
            "scored_at": self.time(),
        }

    def field(self, column_name: str, data_type: str) -> str:
        valid_values = {
            "bigint": str(
                self.random.randrange(2)
                if "FRAUD" in column_name
                else self.key(list(range(20)))
            ),
            "double": str(round(self.random.uniform(-5, 99), 2)),
            "timestamp_ntz": f"{self.time():%Y-%m-%d %H:%M:%S}",
            "array<bigint>": f'"{self.random.sample(range(20), 6)}"',
        }
        return self.sometimes(valid_values[data_type], BAD_FIELDS[data_type], 0.1)

    def lines(self) -> list[dict]:
        names = [
            "02_03_2025-08_03_2025",
            "23_02_2025-01_03_2025",
            "02_03_2025-again",
            "31_02_2025 a/b=%",
            "09_03_2025",
        ]
        rows = []
        for name in names:
            for table in BATCH_FILES[: 2 if name == names[-1] else 3]:
                columns = self.random.sample(
                    list(table.types.items()), len(table.types)
                )
                header = ",".join(column for column, _ in columns)
                for _ in range(50):
                    line = ",".join(self.field(*column) for column in columns)
                    text = self.sometimes(
                        line, ["", header, line + ",", line[:9], line + "\n"], 0.1
                    )
                    file_name = self.sometimes(
                        table.file_name, [table.file_name.upper()], 0.02
                    )
                    rows.append(
                        {
                            "batch_name": name,
                            "file_name": file_name,
                            "header_text": header,
                            "line_text": text,
                        }
                    )
        rows += self.random.choices(rows, k=40) + [
            {**rows[0], "batch_name": "notes", "file_name": "notes.txt"}
        ]
        return [
            {"line_id": line_id, "landed_at": START, **row}
            for line_id, row in enumerate(rows)
        ]

    def record(self) -> object:
        values = [
            self.random.uniform(0, 300),
            *(float(self.random.randint(-5, 60)) for _ in range(7)),
        ]
        values += [self.random.randrange(8), self.random.randrange(24)]
        fields = [
            (
                self.sometimes(key, [key.swapcase()], 0.005),
                self.sometimes(value, BAD_VALUES, 0.03),
            )
            for key, value in zip(RECORD_KEYS, values, strict=True)
        ]
        record = dict(
            self.random.sample([*fields, ("note", '端末 "}')], len(fields) + 1)
        )
        return self.sometimes(record, [None, 7, [record], json.dumps(record)], 0.04)

    def request(self, request_id: int) -> dict:
        is_list = self.random.random() < 0.5
        body = (
            {"transactions": [self.record() for _ in range(self.random.randint(1, 4))]}
            if is_list
            else self.record()
        )
        return {
            "request_id": request_id,
            "received_at": self.time(),
            "endpoint": self.sometimes(
                "/predict_batch" if is_list else "/predict",
                ["/", "/PREDICT", "/predict"],
            ),
            "payload": self.sometimes(
                json.dumps(body, indent=self.random.choice([None, 1])),
                BAD_PAYLOADS,
                0.2,
            ),
        }

    def tree(self, model_id: int, tree_no: int) -> list[dict]:
        nodes = []
        unused_node_nos = self.random.sample(range(1, 500), 200)

        def build_subtree(node_no: int, depth: int) -> None:
            feature_idx = (
                self.random.choice([2, 12, 23, 24, 29, 30, 30, 30, *range(31, 38)])
                if depth
                else -1
            )
            children = (
                [unused_node_nos.pop(), unused_node_nos.pop()] if depth else [-1, -1]
            )
            fraud_count = self.random.randint(0, 4)
            threshold = {30: self.random.choice([20.0, 100.0, 220.0])}.get(
                feature_idx, self.random.choice([0.0, 0.5, 1.0])
            )
            values = (
                model_id,
                tree_no,
                node_no,
                feature_idx,
                threshold,
                *children,
                4 - fraud_count,
                fraud_count,
            )
            column_names = (
                column.split()[0] for column in tables.FOREST_NODES.schema.split(", ")
            )
            nodes.append(dict(zip(column_names, values, strict=True)))
            for child in children if depth else []:
                build_subtree(child, self.random.randrange(depth))

        build_subtree(0, tree_no)
        return nodes


def write_edge_case_data(data_dir: Path, seed: int = 0) -> None:
    """Write edge-case rows to every input table."""
    gen = _DataGenerator(seed)
    releases = {
        5: START + timedelta(days=3),
        2**40: START + timedelta(days=7, hours=2),
        3: START + timedelta(days=20),
    }
    releases[1] = releases[3]
    rows_by_table = {
        tables.CUSTOMERS: gen.customers(),
        tables.TERMINALS: gen.terminals(),
        tables.TRANSACTIONS: gen.with_copies(
            [gen.transaction(row_id) for row_id in range(-5, 1500)]
        ),
        tables.PURCHASES: gen.with_copies(
            [gen.purchase(row_id) for row_id in range(-5, 600)]
        ),
        tables.PROFILE_UPDATES: gen.with_copies(
            [gen.update(row_id) for row_id in range(-5, 200)]
        ),
        tables.REPORTS: gen.with_copies([gen.report(row_id) for row_id in range(30)]),
        tables.RUN_SCORES: gen.with_copies(
            [
                gen.score(run_id, row_id)
                for run_id in (1, 2, 9)
                for row_id in range(1200, 1550)
            ]
        ),
        tables.CSV_LINES: gen.lines(),
        tables.REQUESTS: gen.with_copies(
            [gen.request(row_id) for row_id in range(400)]
        ),
        tables.MODEL_RELEASES: [
            {"model_id": model_id, "published_at": ts, "run_name": "test"}
            for model_id, ts in releases.items()
        ],
        tables.FOREST_NODES: [
            node
            for model_id in releases
            for tree_no in (6, 0, 3, 5)
            for node in gen.tree(model_id, tree_no)
        ],
    }
    for table, rows in rows_by_table.items():
        append_rows(data_dir, table, rows)


def write_empty_data(data_dir: Path) -> None:
    """Write every input table with no rows, except for one published model."""
    rows_by_table = {
        tables.MODEL_RELEASES: [
            {"model_id": 1, "published_at": START, "run_name": "test"}
        ],
        tables.FOREST_NODES: _DataGenerator(0).tree(1, 3),
    }
    for table in tables.INPUT_TABLES:
        append_rows(data_dir, table, rows_by_table.get(table, []))
