"""Helpers for building SQL expressions and using them with the DataFrame API."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: object) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def quoted(text: str | None) -> str:
    """Quote ``text`` as a SQL string literal. Dollar signs are escaped because Spark substitutes ``${...}``."""
    if text is None:
        return "NULL"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL array literal from ``values``."""
    return f"CAST(array({', '.join(map(quoted, values))}) AS array<string>)"


def is_in(value: str, candidates: Iterable[str]) -> str:
    """Build an ``IN`` predicate for ``value``, or false if ``candidates`` is empty."""
    literals = ", ".join(map(quoted, candidates))
    return f"({value} IN ({literals}))" if literals else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with ``OR``, returning false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a ``CASE`` expression that returns the first label whose condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN {quoted(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {cases} ELSE {quoted(otherwise)} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of all labels whose condition is true, in the order given."""
    items = ", ".join(
        f"if({condition}, {quoted(label)}, '')"
        for label, condition in conditions.items()
    )
    return f"array_remove(CAST(array({items}) AS array<string>), '')"


def case_by_value(
    value: str, expressions: Mapping[str, str], otherwise: str = "NULL"
) -> str:
    """Build a ``CASE`` expression that selects the expression whose key equals ``value``."""
    cases = " ".join(
        f"WHEN {quoted(key)} THEN {expression}"
        for key, expression in expressions.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END"


def map_values_to_labels(
    value: str, labels: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Map ``value`` to a label using a small lookup dictionary."""
    return case_by_value(
        value, {key: quoted(label) for key, label in labels.items()}, quoted(otherwise)
    )


def record(**fields: object) -> str:
    """Build a struct with one field per keyword argument."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def explode_structs(structs: Iterable[str]) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return F.expr(f"inline(array({', '.join(structs)}))")
