"""Helpers for controlling Spark's query optimization and code generation."""

from pyspark.sql import DataFrame


def prevent_inlining(expression: str) -> str:
    """Wrap ``expression`` in a generator so that Spark cannot inline it into downstream filters and projections."""
    return f"explode(array({expression}))"


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter like ``df.where(condition)``, but without predicate pushdown. Use for expensive computed columns.

    Spark pushes filters below projections, which recomputes such a column for every reference to it.
    A generator that emits zero or one row gives the same result and is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing downstream operators to be compiled into a separate method.

    Spark compiles a chain of projections into one Java method. The JVM does not JIT-compile methods over
    8,000 bytes, so they run several times slower. An operator that consumes all columns starts a new method.
    """
    return df.selectExpr("inline(array(struct(*)))")
