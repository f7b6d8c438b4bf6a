"""Declarative dataset schemas and validation rules.

Readers, cleaning and quality checks are all generated from a `RuleSet`, so adding a dataset or changing
a rule only requires updating the declarations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from graphlib import TopologicalSorter
from typing import Any, Literal

_IDENTIFIER_PATTERN = re.compile(r"[a-z_][a-z0-9_]*")


def _validate_identifier(name: str) -> None:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must be lower-case letters, digits and underscores, and not start with a digit"
        )


@dataclass(frozen=True)
class Field:
    """A column definition: its type after cleaning and the constraints on its values."""

    name: str
    type: str = "string"
    required: bool = True
    positive: bool = False
    allowed: tuple[str, ...] = ()
    refers_to: str | None = None

    def __post_init__(self) -> None:
        _validate_identifier(self.name)


@dataclass(frozen=True)
class Dataset:
    """A source dataset definition. The first field is the primary key.

    `versioned_by` names a timestamp field. If it is set, deduplication keeps the latest row for each key;
    otherwise, differing rows with the same key are all rejected as conflicts.
    """

    name: str
    fields: tuple[Field, ...]
    file_format: Literal["csv", "json"] = "csv"
    versioned_by: str | None = None

    def __post_init__(self) -> None:
        _validate_identifier(self.name)
        if any(field.type != "string" for field in (self.fields[0], *self.references)):
            raise ValueError(
                f"{self.name}: keys and references are matched as text and must have the type string"
            )
        if self.version and self.version.type != "timestamp":
            raise ValueError(
                f"{self.name}: the version field {self.versioned_by} must be a timestamp"
            )

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Dataset:
        """Deserialize a dataset from the output of `dataclasses.asdict`."""
        fields = tuple(
            Field(**field | {"allowed": tuple(field["allowed"])})
            for field in data["fields"]
        )
        return cls(**data | {"fields": fields})

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def version(self) -> Field | None:
        return self.field(self.versioned_by) if self.versioned_by else None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.refers_to]

    @property
    def text_schema(self) -> str:
        """The DDL schema of raw records. Every column is a string so that malformed values are preserved."""
        return ", ".join(f"{name} string" for name in self.columns)

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]


class RuleSet:
    """A set of datasets that reference only each other. Iterates in topological order, parents first."""

    def __init__(self, *datasets: Dataset) -> None:
        self._datasets = {dataset.name: dataset for dataset in datasets}
        parents = {
            dataset.name: [field.refers_to for field in dataset.references]
            for dataset in datasets
        }
        if (
            undeclared := {name for names in parents.values() for name in names}
            - parents.keys()
        ):
            raise ValueError(f"References to undeclared datasets: {sorted(undeclared)}")

        # Datasets in the same topological generation are independent and can be processed in parallel.
        self.generations: list[list[Dataset]] = []
        sorter = TopologicalSorter(parents)
        sorter.prepare()
        while ready := sorter.get_ready():
            self.generations.append(
                [dataset for dataset in datasets if dataset.name in ready]
            )
            sorter.done(*ready)

    def __iter__(self) -> Iterator[Dataset]:
        return (dataset for generation in self.generations for dataset in generation)

    def __getitem__(self, name: str) -> Dataset:
        return self._datasets[name]

    @property
    def names(self) -> list[str]:
        return [dataset.name for dataset in self]

    def with_rule(self, dataset: str, column: str, **overrides: Any) -> RuleSet:
        """Return a copy with one field's rules overridden, e.g. `with_rule("customers", "email", required=False)`."""
        old_dataset = self[dataset]
        new_field = replace(old_dataset.field(column), **overrides)
        new_dataset = replace(
            old_dataset,
            fields=tuple(
                new_field if field.name == column else field
                for field in old_dataset.fields
            ),
        )
        return RuleSet(*(self._datasets | {dataset: new_dataset}).values())


# The retailer's four feeds: columns in source file order, with their types and allowed values.
CUSTOMERS = Dataset(
    "customers",
    (
        Field("customer_id"),
        Field("first_name"),
        Field("last_name"),
        Field("email"),
        Field("city", required=False),
        Field("country", required=False),
        Field("signup_date", "date"),
        Field("updated_at", "timestamp"),
    ),
    versioned_by="updated_at",
)
PRODUCTS = Dataset(
    "products",
    (
        Field("product_id"),
        Field("product_name"),
        Field("category"),
        Field("unit_price", "decimal(10,2)", positive=True),
        Field("is_active", "boolean"),
    ),
)
ORDERS = Dataset(
    "orders",
    (
        Field("order_id"),
        Field("customer_id", refers_to="customers"),
        Field("order_date", "date"),
        Field("status", allowed=("completed", "shipped", "pending", "cancelled")),
        Field("channel", allowed=("web", "mobile", "store")),
    ),
    file_format="json",
)
ORDER_ITEMS = Dataset(
    "order_items",
    (
        Field("order_item_id"),
        Field("order_id", refers_to="orders"),
        Field("product_id", refers_to="products"),
        Field("quantity", "int", positive=True),
        Field("unit_price", "decimal(10,2)", positive=True),
    ),
)
RETAIL = RuleSet(CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
