"""Generate a small retail data directory with an unrealistically high rate of data quality issues.

All names, addresses and corrupted lines are synthetic test data.
"""

import json
from collections.abc import Callable, Iterator
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.records import make_customer, item, make_order, make_product
from tillworks.rulebook import RETAIL, Dataset
from tillworks.sources.inputs import (
    CONTROL_TOTALS,
    KNOWN_ISSUES,
    LANDING_LINES,
    RECORD_DELETIONS,
    raw_table,
    update_table,
)

_KEY_SPECS = {
    "customers": ("C", 60),
    "products": ("P", 30),
    "orders": ("O", 400),
    "order_items": ("I", 1800),
}
_START_DATE = date(2025, 3, 1)
_EDGE_CASE_STRINGS = (
    None,
    "",
    "  ",
    "\t",
    "\u00a0",
    'a,"b"',
    "back\\slash",
    "Ünï 名前 \U0001f600",
    "\ufb01",
    "#1",
    "x" * 3000,
)
_EDGE_CASE_VALUES = {
    "string": _EDGE_CASE_STRINGS,
    "date": (
        "2025-02-30",
        "2025-1-5",
        "20250105",
        "2025-01-05 ",
        "2025-01-05T00:00:00",
        "1950-06-01",
        "2099-12-31",
    ),
    "timestamp": (
        "2025-01-05 10:00:00",
        "2025-01-05T24:00:00",
        "2025-01-05T10:00:00Z",
        "1899-12-31T23:59:59",
    ),
    "boolean": ("TRUE", "False", "yes", "1", "true\t"),
    "int": ("0", "-1", "+2", "003", "2.0", "1e2", "\t4\n", "2147483648", "two"),
    "decimal(10,2)": (
        "0",
        "0.004",
        "0.005",
        "-1",
        ".75",
        "8.",
        "1e2",
        "12,50",
        "NaN",
        "99999999.995",
        "99999999.99",
    ),
}
_ISSUE_CATEGORIES = (
    "null_key",
    "exact_duplicate",
    "changed_record",
    "malformed_value",
    "invalid_value",
    "orphan_reference",
)
_AUXILIARY_TABLES = (LANDING_LINES, CONTROL_TOTALS, KNOWN_ISSUES, RECORD_DELETIONS)
_SCHEMAS = {
    table.name: table.schema
    for table in (
        *_AUXILIARY_TABLES,
        *map(raw_table, RETAIL),
        *map(update_table, RETAIL),
    )
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class _RetailDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def key(self, dataset_name: str) -> str:
        """Return a random key, heavily skewed towards low IDs. Some keys fall outside the extract's range."""
        prefix, count = _KEY_SPECS[dataset_name]
        return f"{prefix}{int(1.1 * count * self.random.random() ** 2)}"

    def day(self) -> date:
        return _START_DATE + timedelta(
            weeks=self.random.randrange(72), days=self.random.randrange(2)
        )

    def valid(self, dataset_name: str, key: str) -> dict:
        choice = self.random.choice
        if dataset_name == "customers":
            email = f"{choice('aA')}{self.random.randrange(90)}@example.{choice(['com', 'com', 'invalid'])}"
            updated_at = f"{self.day()}T{choice(['00:00:00', '23:59:59'])}"
            return make_customer(
                key,
                email=email,
                country=choice(["CH", "ch", "DE", None]),
                updated_at=updated_at,
            )
        if dataset_name == "products":
            name, category = choice(
                [
                    ("Red Kettle", "Kitchen"),
                    ("Red Spade", "Garden"),
                    ("Lamp", "kitchen"),
                ]
            )
            return make_product(
                key,
                product_name=name,
                category=category,
                unit_price=choice(["10", "10.00", "19.99"]),
            )
        if dataset_name == "orders":
            status = choice(
                [
                    "completed",
                    "completed",
                    "completed",
                    "shipped",
                    "pending",
                    "cancelled",
                    "returned",
                ]
            )
            channel = choice(["web", "web", "mobile", "store"])
            return make_order(
                key,
                self.key("customers"),
                order_date=str(self.day()),
                status=status,
                channel=channel,
            )
        price = choice(["9.99", "10", "19.99", "25.50"])
        return item(
            key,
            self.key("orders"),
            self.key("products"),
            quantity=choice("1123"),
            unit_price=price,
        )

    def spoiled(self, dataset: Dataset, record: dict) -> dict:
        field = self.random.choice(dataset.fields)
        return record | {
            field.name: self.random.choice([None, "", *_EDGE_CASE_VALUES[field.type]])
        }

    def padded(self, record: dict) -> dict:
        column = self.random.choice(list(record))
        return record | {
            column: self.random.choice([" {}", "{} ", " {}  "]).format(
                record[column] or ""
            )
        }

    def records(self, dataset: Dataset, key: str) -> Iterator[dict]:
        """Yield a record for the key, occasionally followed by duplicates and conflicting versions."""
        record = self.valid(dataset.name, key)
        while self.random.random() < 0.12:
            record = self.spoiled(dataset, record)
        yield record
        while self.random.random() < 0.2:
            other_versions = [self.valid(dataset.name, key)] * (
                4 if dataset.version else 1
            )
            yield self.random.choice(
                [
                    record,
                    record,
                    self.padded(record),
                    self.spoiled(dataset, record),
                    *other_versions,
                ]
            )

    def arrived(self, dataset: Dataset, keys: list[str]) -> list[dict]:
        rows = [record for key in keys for record in self.records(dataset, key)]
        rows += [
            dict.fromkeys(dataset.columns, blank) for blank in (None, None, "", " ")
        ]
        self.random.shuffle(rows)
        return [row | self.arrival() for row in rows]

    def arrival(self) -> dict:
        midnight = datetime.combine(self.day(), datetime.min.time(), UTC)
        received_at = midnight - timedelta(microseconds=self.random.randrange(2))
        return {
            "source_file": self.random.choice(["a", "B", "b", "é"]),
            "received_at": received_at,
        }

    def updates(self, dataset: Dataset) -> list[dict]:
        rows = self.arrived(
            dataset,
            [self.key(dataset.name) for _ in range(_KEY_SPECS[dataset.name][1] // 4)],
        )
        batches = [(1, "one"), (2, "two"), (2, "two again"), (10, "ten")] + [
            (3, "three")
        ] * bool(dataset.references)
        return [
            row
            | dict(
                zip(("batch_id", "run_id"), self.random.choice(batches), strict=True)
            )
            for row in rows
        ]

    def file(self, dataset: Dataset, records: list[dict]) -> list[str | None]:
        if dataset.file_format == "json":
            return [
                json.dumps(dict(self.random.sample(list(row.items()), len(row))))
                for row in records
            ]

        def format_csv_field(value: str | None) -> str:
            text = (value or "").replace("\n", "").replace("\\", "")
            needs_quotes = "," in text or '"' in text or self.random.random() < 0.1
            return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

        header = self.random.choice([str.lower, str.upper])(",".join(dataset.columns))
        return [
            header,
            *(",".join(map(format_csv_field, row.values())) for row in records),
        ]

    def landing_lines(self) -> Iterator[dict]:
        """Yield the lines of one delivery per `_DELIVERY_FAULTS` entry, injecting the fault into one dataset folder."""
        record_pool = {
            d: [row for _ in range(12) for row in self.records(d, self.key(d.name))]
            for d in RETAIL
        }
        for delivery_no, (target_dataset, inject_fault) in enumerate(
            _DELIVERY_FAULTS, start=1
        ):
            for dataset in RETAIL:
                lines = self.file(dataset, self.random.sample(record_pool[dataset], 10))
                for file_no, file_lines in enumerate(
                    inject_fault(lines) if dataset.name == target_dataset else [lines]
                ):
                    file_metadata = {
                        "delivery_id": 2 * delivery_no,
                        "dataset": dataset.name,
                        "file_name": f"part-{file_no}",
                    }
                    for line_no, text in list(enumerate(file_lines, start=1)) or [
                        (0, None)
                    ]:
                        yield file_metadata | {"line_no": line_no, "line_text": text}
        yield {
            "delivery_id": 2,
            "dataset": "returns",
            "file_name": "part-0",
            "line_no": 1,
            "line_text": "ignored",
        }

    def deletions(self) -> Iterator[dict]:
        for deletion_id in range(120):
            dataset_name = self.random.choices(RETAIL.names, [3, 1, 10, 16])[0]
            key = self.key(dataset_name)
            yield {
                "deletion_id": deletion_id,
                "dataset": self.random.choice(
                    [dataset_name] * 18 + [dataset_name.upper(), "customers"]
                ),
                "record_key": self.random.choice(
                    [key] * 16 + [f" {key}", key.lower(), " ", None]
                ),
                "batch_id": self.random.choice([1, 2, 10]),
            }

    def known_issues(self) -> Iterator[dict]:
        for issue_id in range(600):
            dataset = self.random.choice(list(RETAIL))
            yield {
                "issue_id": issue_id,
                "dataset": self.random.choice([dataset.name] * 19 + ["returns"]),
                "row_key": self.random.choice(
                    [self.key(dataset.name)] * 18 + [None, ""]
                ),
                "column_name": self.random.choice([*dataset.columns, "source_file"]),
                "category": self.random.choice([*_ISSUE_CATEGORIES, "other"]),
            }


# (dataset name, fault) pairs. Each fault maps the lines of a valid file to the files in that dataset's folder.
_DELIVERY_FAULTS: list[tuple[str, Callable[[list], list[list]]]] = [
    ("customers", lambda lines: []),
    ("customers", lambda lines: [["", "  ", *lines, None], [], lines[:1]]),
    ("orders", lambda lines: [lines, lines]),
    ("customers", lambda lines: [lines, lines[1:]]),
    (
        "customers",
        lambda lines: [[*lines, lines[1] + ",", "too,few", "\t", "x," * 50_000]],
    ),
    ("products", lambda lines: [lines[:1], [" "]]),
    ("products", lambda lines: [[lines[0], "P1,,Garden,,true"]]),
    (
        "orders",
        lambda lines: [
            [
                *lines,
                lines[0][:-1],
                f"[{lines[0]}]",
                lines[0] + lines[0],
                "null",
                "{'a': 1}",
            ]
        ],
    ),
    (
        "orders",
        lambda lines: [
            [
                *lines,
                "{}",
                lines[0][:-1] + ', "status": 5}',
                lines[0].replace("status", "Status"),
            ]
        ],
    ),
    ("orders", lambda lines: [[]]),
    (
        "orders",
        lambda lines: [[*lines, lines[0] + ",null]", f"{lines[0]},{lines[1]}]"]],
    ),
    ("order_items", lambda lines: [lines[:4]]),
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _RetailDataGenerator(seed)
    result = {
        LANDING_LINES.name: list(generator.landing_lines()),
        KNOWN_ISSUES.name: list(generator.known_issues()),
    }
    result[CONTROL_TOTALS.name] = [
        {
            "branch_id": branch_id,
            "delivery_id": 2 * delivery_no,
            "dataset": name,
            "expected_rows": expected_rows,
        }
        for delivery_no in range(len(_DELIVERY_FAULTS) + 1)
        for name in (*RETAIL.names, "returns")
        for branch_id, expected_rows in enumerate((0, 4, 6))
    ]
    for dataset in RETAIL:
        prefix, count = _KEY_SPECS[dataset.name]
        result[raw_table(dataset).name] = generator.arrived(
            dataset, [f"{prefix}{i}" for i in range(count)]
        )
        result[update_table(dataset).name] = generator.updates(dataset)

    result["raw_products"].append(make_product("never sold") | generator.arrival())
    # Add a product bundle so that the data contains frequent itemsets.
    for product_id in ("PA", "PB", "Pa", "Pé"):
        result["raw_products"].append(make_product(product_id) | generator.arrival())
        result["raw_order_items"] += [
            item(f"I{product_id}{n}", f"O{n}", product_id) | generator.arrival()
            for n in range(300, 350)
        ]
    return result | {RECORD_DELETIONS.name: list(generator.deletions())}


def write(
    rows_by_table: dict[str, list[dict]], output_dir: Path, file_name: str = "part-0"
) -> str:
    """Write one Parquet file to each table's directory and return the path of the data directory."""
    for name, rows in rows_by_table.items():
        columns = (column.split() for column in _SCHEMAS[name].split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns
        )
        (output_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{name}.parquet" / f"{file_name}.parquet",
        )
    return str(output_dir)
