"""Making sure that a caller's SQL only reads."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

#: Parts of a plan that run a program or call any Java method, and how SQL writes them.
FORBIDDEN = {"ScriptTransformation": "TRANSFORM ... USING", "CallMethodViaReflection": "reflect or java_method"}


def _each(sequence) -> Iterator:
    items = sequence.iterator()
    while items.hasNext():
        yield items.next()


def plan_parts(df: DataFrame) -> set[str]:
    """The kinds of operators and expressions in what ``df`` will run, views and subqueries included.

    This looks at the plan after names are resolved, so no spelling, alias or
    stored view hides a function.  Nothing runs.
    """
    found, todo = set(), [df._jdf.queryExecution().analyzed()]
    while todo:
        part = todo.pop()
        found.add(part.getClass().getSimpleName())
        todo += [*_each(part.children()), *_each(part.innerChildren())]
        if hasattr(part, "expressions") and part.getClass().getName().startswith("org.apache.spark.sql.catalyst.plans"):
            todo += _each(part.expressions())
    return found


def only_reads(df: DataFrame) -> DataFrame:
    """``df``, or a ``PermissionError`` if it would run a program or call Java methods by name."""
    if bad := sorted(FORBIDDEN[part] for part in plan_parts(df) & set(FORBIDDEN)):
        raise PermissionError(f"not allowed in a read-only query: {', '.join(bad)}")
    return df
