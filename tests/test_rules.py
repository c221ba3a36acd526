"""Each kind of quality rule finds the faults planted for it. The damaged rows are made up for the test."""

import pytest

from tests.support import to_multiset
from tieout.operators import rules
from tieout.operators.rules import Rule


@pytest.fixture(scope="module")
def relations(spark):
    fact_rows = [
        (1, "a", "RED"),
        *[(1, "x", "AMBER")] * 2,
        (2, None, "red"),
        (None, "A", None),
        (None, None, "RED"),
    ]
    return {
        "facts": spark.createDataFrame(
            fact_rows, "id int, owner string, status string"
        ),
        "owners": spark.createDataFrame([("a",), ("b",), (None,)], "owner string"),
    }


def test_checks_return_violations(relations):
    facts_df = relations["facts"]
    assert to_multiset(rules.find_duplicate_keys(facts_df, ["id"])) == to_multiset(
        [(1, 3)]
    )
    assert to_multiset(
        rules.find_null_values(facts_df, ["id", "owner"]).select("column_name")
    ) == to_multiset([("id",), ("owner",)] * 2)
    assert to_multiset(
        rules.find_orphan_rows(facts_df, relations["owners"], ["owner"]).select("owner")
    ) == to_multiset([("x",), ("x",), ("A",)])
    assert to_multiset(
        rules.find_unaccepted_values(facts_df, "status", ["GREEN", "RED"])
    ) == to_multiset([("AMBER", 2), ("red", 1)])


def test_report_counts_violations_and_sorts_failures_first(relations):
    quality_rules = [
        Rule(rules.UNIQUE, "owners", "owner"),
        Rule(rules.UNIQUE, "facts", "id"),
        Rule(rules.NOT_NULL, "facts", "id"),
        Rule(rules.RELATIONSHIPS, "facts", "owner", parent="owners"),
        Rule(rules.ACCEPTED_VALUES, "facts", "status", accepted=("GREEN", "RED")),
        Rule(
            rules.SINGULAR,
            "facts",
            "the first id's rows",
            find=lambda tables: tables["facts"].filter("id = 1"),
        ),
        Rule(
            rules.SINGULAR,
            "facts",
            "negative ids",
            find=lambda tables: tables["facts"].filter("id < 0"),
        ),
    ]
    report_df = rules.evaluate_rules(relations, quality_rules)
    assert list(map(tuple, report_df.collect())) == [
        ("accepted_values", "facts", "status", 2, "FAIL"),
        ("not_null", "facts", "id", 2, "FAIL"),
        ("relationships", "facts", "owner", 3, "FAIL"),
        ("singular", "facts", "the first id's rows", 3, "FAIL"),
        ("unique", "facts", "id", 1, "FAIL"),
        ("singular", "facts", "negative ids", 0, "PASS"),
        ("unique", "owners", "owner", 0, "PASS"),
    ]
    assert tuple(rules.summarise_report(report_df).first()) == (7, 2, 5)


def test_rejects_unknown_rule_type(relations):
    with pytest.raises(ValueError, match="unknown kind"):
        rules.evaluate_rules(relations, [Rule("uniq", "facts", "id")])
