"""Boolean conditions that depend on other named conditions, resolved in few iterations.

A condition is True, False, None for unknown, or a binary decision tree of the form
``(name, if_false, if_true)``. Trees test variables in descending name order and contain no
redundant tests, so equivalent conditions are equal tuples.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.operators.joins import union_all
from tablewright.sources.scratch import materialize_with_metrics

Condition = bool | None | tuple

# A condition with more variables than this is treated as unknown until some of them are resolved.
MAX_NAMES = 12

# Row schema for a named condition: its name, its JSON encoding and the names it depends on.
NAMED_CONDITION_SCHEMA = "name string, condition string, inputs array<string>"


@lru_cache(maxsize=2**14)
def names_in(condition: Condition) -> frozenset[str]:
    """Return the variable names that a condition depends on."""
    if not isinstance(condition, tuple):
        return frozenset()
    name, if_false, if_true = condition
    return names_in(if_false) | names_in(if_true) | {name}


@lru_cache(maxsize=2**14)
def choose(test: Condition, if_true: Condition, if_false: Condition) -> Condition:
    """Build the condition equivalent to ``if_true if test else if_false``."""
    if test is True or if_true == if_false:
        return if_true
    if test is False:
        return if_false
    names = names_in(test) | names_in(if_true) | names_in(if_false)
    if not 0 < len(names) <= MAX_NAMES:
        return None
    name = max(names)

    def build_branch(value: bool) -> Condition:
        operands = test, if_true, if_false
        return choose(
            *(node[1 + value] if name in names_in(node) else node for node in operands)
        )

    low = build_branch(False)
    high = build_branch(True)
    return low if low == high else (name, low, high)


def substitute(condition: Condition, values: Mapping[str, Condition]) -> Condition:
    """Replace each variable with its value. Variables missing from ``values`` are unknown."""
    if not isinstance(condition, tuple):
        return condition
    name, if_false, if_true = condition
    return choose(
        values.get(name), substitute(if_true, values), substitute(if_false, values)
    )


def from_json(text: str | None) -> Condition:
    """Deserialize a condition from JSON. Null or empty input is treated as unknown."""

    def lists_to_tuples(node) -> Condition:
        return tuple(map(lists_to_tuples, node)) if isinstance(node, list) else node

    return lists_to_tuples(json.loads(text or "null"))


def as_row(name: str, condition: Condition) -> tuple:
    """Serialize a condition to a row matching ``NAMED_CONDITION_SCHEMA``."""
    return name, json.dumps(condition), sorted(names_in(condition))


def _substitute_inputs(name: str, condition: str, inputs: list[dict]) -> tuple:
    values = {binding["input"]: from_json(binding["value"]) for binding in inputs}
    return as_row(name, substitute(from_json(condition), values))


def settled(conditions: DataFrame) -> DataFrame:
    """Resolve every condition in a materialized ``NAMED_CONDITION_SCHEMA`` table to a constant.

    Dependencies must be acyclic. Each iteration inlines the direct dependencies of every
    unresolved condition. This pointer jumping resolves a chain of n conditions in log2(n) steps.
    """
    resolved_dfs = []
    has_inputs = F.size("inputs") > 0
    has_unresolved = not conditions.filter(has_inputs).isEmpty()
    while has_unresolved:
        resolved_dfs.append(conditions.filter(~has_inputs))
        unresolved_df = conditions.filter(has_inputs)
        values_df = union_all([*resolved_dfs, unresolved_df]).selectExpr(
            "name AS input", "condition AS value"
        )
        bindings_df = unresolved_df.withColumn("input", F.explode("inputs")).join(
            values_df, "input", "left"
        )
        inputs = F.collect_list(F.struct("input", "value")).alias("inputs")
        substituted_df = tasks.map_rows(
            bindings_df.groupBy("name", "condition").agg(inputs),
            _substitute_inputs,
            NAMED_CONDITION_SCHEMA,
        )
        conditions, metrics = materialize_with_metrics(
            substituted_df, open=F.count_if(has_inputs)
        )
        has_unresolved = metrics["open"] > 0
    return union_all([*resolved_dfs, conditions])
