"""Generic data quality checks: list the violations of one rule, or count violations for many rules at once."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tieout.operators.frames import literal_table, sql_text, union_by_name
from tieout.operators.skew import join_lookup
from tieout.runtime.scratch import materialize

Relations = Mapping[str, DataFrame]

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"
ACCEPTED_VALUES = "accepted_values"
SINGULAR = "singular"
REPORT_ORDER = ("status", "kind", "relation", "subject")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their number of ``occurrences``, ignoring keys that contain a null."""
    key_counts_df = (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(expr("count(*) AS occurrences"))
    )
    return key_counts_df.filter("occurrences > 1")


def find_null_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the affected column in ``column_name``."""
    null_names_sql = ", ".join(
        f"IF({column} IS NULL, '{column}', NULL)" for column in columns
    )
    invalid_df = rows.filter(" OR ".join(f"{column} IS NULL" for column in columns))
    return invalid_df.selectExpr(
        "*", f"explode(array_compact(array({null_names_sql}))) AS column_name"
    )


def find_missing_keys(
    rows: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize the distinct keys of ``rows`` missing from ``parent_df``, ignoring keys that contain a null.

    Only distinct keys are shuffled. Few are expected to be missing, so the result can be joined back
    without shuffling ``rows``.
    """
    all_keys_df = union_by_name(
        [
            rows.selectExpr(*keys, "false AS is_parent"),
            parent_df.selectExpr(*keys, "true AS is_parent"),
        ]
    )
    key_status_df = (
        all_keys_df.dropna()
        .groupBy(*keys)
        .agg(expr("bool_or(is_parent) AS has_parent"))
    )
    return materialize(key_status_df.filter("NOT has_parent").select(*keys))


def find_orphan_rows(
    rows: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is missing from ``parent_df``, ignoring keys that contain a null."""
    return join_lookup(rows, find_missing_keys(rows, parent_df, keys), keys, "semi")


def find_unaccepted_values(
    rows: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return each non-null ``bad_value`` of ``column`` outside ``accepted_values``, with its ``row_count``."""
    invalid_df = rows.filter(~col(column).isin(*accepted_values))
    return invalid_df.groupBy(col(column).alias("bad_value")).agg(
        expr("count(*) AS row_count")
    )


@dataclass(frozen=True)
class Rule:
    """A data quality rule on the ``subject`` column of a relation.

    A ``relationships`` rule names a ``parent`` relation with a column of the same name. An
    ``accepted_values`` rule lists the allowed values in ``accepted``. A ``singular`` rule provides a
    custom query, ``find``, that returns one row per violation.
    """

    kind: str
    relation: str
    subject: str
    parent: str | None = None
    accepted: tuple[str, ...] = ()
    find: Callable[[Relations], DataFrame] | None = None

    def __post_init__(self):
        if self.kind not in (
            UNIQUE,
            NOT_NULL,
            RELATIONSHIPS,
            ACCEPTED_VALUES,
            SINGULAR,
        ):
            raise ValueError(f"unknown kind of rule: {self.kind}")

    @property
    def relevant_rows(self) -> str:
        """SQL predicate for rows that could violate this column rule. Only these rows are shuffled."""
        if self.kind == ACCEPTED_VALUES:
            return f"{self.subject} NOT IN ({', '.join(map(sql_text, self.accepted))})"
        return (
            f"{self.subject} IS NULL"
            if self.kind == NOT_NULL
            else f"{self.subject} IS NOT NULL"
        )


def _rule_value_sql(
    rule_index: int, column: str, predicate: str, is_parent: bool = False
) -> str:
    return f"IF({predicate}, struct({rule_index}L AS rule, string({column}) AS value, {is_parent} AS is_parent), NULL)"


def _extract_rule_values(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Return the values to check as ``(rule, value, is_parent)`` rows. Column rules share one scan per relation."""
    exprs_by_relation, scans = defaultdict(list), []
    for rule_index, rule in enumerate(rules):
        if rule.kind == SINGULAR:
            violations_df = rule.find(relations)
            scans.append(
                violations_df.selectExpr(
                    f"{rule_index}L AS rule",
                    "string(NULL) AS value",
                    "false AS is_parent",
                )
            )
            continue
        exprs_by_relation[rule.relation].append(
            _rule_value_sql(rule_index, rule.subject, rule.relevant_rows)
        )
        if rule.kind == RELATIONSHIPS:
            exprs_by_relation[rule.parent].append(
                _rule_value_sql(
                    rule_index, rule.subject, rule.relevant_rows, is_parent=True
                )
            )
    scans += [
        relations[name].selectExpr(f"inline(array({', '.join(exprs)}))")
        for name, exprs in exprs_by_relation.items()
    ]
    return union_by_name(scans).filter("rule IS NOT NULL")


def count_violations(relations: Relations, rules: Sequence[Rule]) -> dict[Rule, int]:
    """Return the number of violations of each rule.

    ``unique`` counts distinct duplicated values and ``accepted_values`` counts distinct invalid values;
    the other kinds count rows. All rules share a single shuffle with map-side aggregation, so foreign
    key checks need no join and frequent values cause no skew.
    """
    value_counts_df = (
        _extract_rule_values(relations, rules)
        .groupBy("rule", "value")
        .agg(
            expr("count_if(NOT is_parent) AS seen"),
            expr("bool_or(is_parent) AS has_parent"),
        )
    )
    kinds_sql = ", ".join(f"'{rule.kind}'" for rule in rules)
    violations_sql = f"""CASE array({kinds_sql})[int(rule)]
        WHEN '{UNIQUE}' THEN IF(seen > 1, 1, 0)
        WHEN '{ACCEPTED_VALUES}' THEN 1
        ELSE IF(has_parent, 0, seen)
    END"""
    violation_counts = dict(
        value_counts_df.groupBy("rule").agg(expr(f"sum({violations_sql})")).collect()
    )
    return {
        rule: violation_counts.get(rule_index, 0)
        for rule_index, rule in enumerate(rules)
    }


def build_rule_report(
    spark: SparkSession, violation_counts: Mapping[Rule, int]
) -> DataFrame:
    """Return one row per rule with its ``violations`` and ``status``, failures first."""
    rows = [
        {
            "kind": rule.kind,
            "relation": rule.relation,
            "subject": rule.subject,
            "violations": count,
        }
        for rule, count in violation_counts.items()
    ]
    report_df = literal_table(spark, rows).selectExpr(
        "*", "IF(violations > 0, 'FAIL', 'PASS') AS status"
    )
    return report_df.coalesce(1).sortWithinPartitions(*REPORT_ORDER)


def evaluate_rules(relations: Relations, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` and return the report from :func:`build_rule_report`."""
    return build_rule_report(
        next(iter(relations.values())).sparkSession, count_violations(relations, rules)
    )


def summarise_report(report_df: DataFrame) -> DataFrame:
    """Count total, passing and failing rules. Any status other than PASS is a failure."""
    return report_df.selectExpr(
        "count(*) AS total_rules",
        "count_if(status = 'PASS') AS passing",
        "count_if(status IS DISTINCT FROM 'PASS') AS failing",
    )
