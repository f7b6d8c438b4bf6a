from graphlib import CycleError

import pytest

from tillworks.rulebook import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETAIL,
    Dataset,
    Field,
    RuleSet,
)


def test_datasets_are_topologically_sorted():
    rule_set = RuleSet(ORDER_ITEMS, ORDERS, PRODUCTS, CUSTOMERS)
    assert rule_set.generations == [[PRODUCTS, CUSTOMERS], [ORDERS], [ORDER_ITEMS]]


def test_with_rule_does_not_mutate_original():
    updated_rule_set = RETAIL.with_rule("customers", "email", required=False)
    assert not updated_rule_set["customers"].field("email").required
    assert RETAIL["customers"].field("email").required
    assert updated_rule_set.names == RETAIL.names


def test_foreign_key_requires_declared_parent():
    with pytest.raises(ValueError, match="customers"):
        RuleSet(ORDERS)


def test_rejects_circular_references():
    with pytest.raises(CycleError):
        RuleSet(
            Dataset(
                "staff", (Field("staff_id"), Field("manager_id", refers_to="staff"))
            )
        )


@pytest.mark.parametrize("name", ["Name", "a b", "a'b", "1a", "", "a\n"])
def test_rejects_invalid_field_names(name):
    with pytest.raises(ValueError):
        Field(name)


def test_requires_string_key_and_timestamp_version_column():
    with pytest.raises(ValueError, match="keys"):
        Dataset("things", (Field("thing_id", "int"),))
    with pytest.raises(ValueError, match="version"):
        Dataset(
            "things", (Field("thing_id"), Field("seen", "date")), versioned_by="seen"
        )
