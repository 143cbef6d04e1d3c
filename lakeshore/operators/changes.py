"""Row-level table changes as DataFrame operators: merge, update, delete,
replace-where, schema-checked append and constraint validation.

Each operator returns the new table state as a DataFrame; publishing it as a new
version (a new directory) is the caller's step, so a reader never sees a table
half rewritten and the operators stay pure plans that Catalyst can optimize.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MergeConflictError(ValueError):
    """Several source rows would change the same target row."""


class SchemaMismatchError(ValueError):
    """An append carries columns or types the target does not have."""


class ReplaceWhereError(ValueError):
    """A replace-where write holds rows outside the slice it replaces."""


@dataclass
class Clause:
    """One WHEN clause of a merge.

    kind: ``matched``, ``not_matched`` (source only) or ``not_matched_by_source``
    (target only).  action: ``update``, ``delete`` or ``insert``.  ``condition`` and
    ``assignments`` refer to target and source columns through :func:`tcol` and
    :func:`scol`.
    """
    kind: str
    action: str
    condition: Column | None = None
    assignments: Mapping[str, Column] = field(default_factory=dict)


def when_matched_update(assignments: Mapping[str, Column], condition: Column | None = None) -> Clause:
    return Clause("matched", "update", condition, assignments)


def when_matched_delete(condition: Column | None = None) -> Clause:
    return Clause("matched", "delete", condition)


def when_not_matched_insert(assignments: Mapping[str, Column], condition: Column | None = None) -> Clause:
    return Clause("not_matched", "insert", condition, assignments)


def when_not_matched_by_source_update(assignments: Mapping[str, Column],
                                      condition: Column | None = None) -> Clause:
    return Clause("not_matched_by_source", "update", condition, assignments)


def when_not_matched_by_source_delete(condition: Column | None = None) -> Clause:
    return Clause("not_matched_by_source", "delete", condition)


def merge(target: DataFrame, source: DataFrame, on: Sequence[str],
          clauses: Sequence[Clause], check_unique_source: bool = True) -> DataFrame:
    """MERGE INTO target USING source ON keys, with ordered clauses.

    One full outer join on the keys; presence is tracked with flags rather than
    inferred from null keys, so rows with null non-key values behave correctly.
    For each row the first clause of its kind whose condition holds decides; a row
    no clause takes is kept unchanged (target rows) or ignored (source rows).
    Rows whose key is null never match.  With ``check_unique_source`` a source key
    matching a target row more than once raises ``MergeConflictError``.
    """
    keys = list(on)
    tcols = target.columns
    t = target.select(*[F.col(c).alias(f"t.{c}") for c in tcols]).withColumn("_t", F.lit(True))
    s = source.select(*[F.col(c).alias(f"s.{c}") for c in source.columns]).withColumn("_s", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"`t.{k}`") == F.col(f"`s.{k}`")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")

    if check_unique_source:
        dup = (joined.filter(F.col("_t") & F.col("_s"))
                     .groupBy(*[F.col(f"`t.{k}`") for k in keys]).count()
                     .filter(F.col("count") > 1).limit(1).count())
        if dup:
            raise MergeConflictError("several source rows match one target row")

    matched = F.coalesce(F.col("_t"), F.lit(False)) & F.coalesce(F.col("_s"), F.lit(False))
    only_s = F.col("_t").isNull()
    only_t = F.col("_s").isNull()
    kind_flag = {"matched": matched, "not_matched": only_s, "not_matched_by_source": only_t}

    # action code per row: index of the first clause that applies, or -1.
    action = F.lit(-1)
    for i in reversed(range(len(clauses))):
        cl = clauses[i]
        applies = kind_flag[cl.kind]
        if cl.condition is not None:
            applies = applies & F.coalesce(cl.condition, F.lit(False))
        action = F.when(applies, F.lit(i)).otherwise(action)
    joined = joined.withColumn("_action", action)

    out_cols = []
    for c in tcols:
        expr = F.when(F.col("_t").isNotNull(), F.col(f"`t.{c}`"))  # kept target rows by default
        for i, cl in enumerate(clauses):
            if cl.action in ("update", "insert"):
                value = cl.assignments[c] if c in cl.assignments else (
                    F.col(f"`t.{c}`") if cl.action == "update" else F.lit(None))
                expr = F.when(F.col("_action") == i, value).otherwise(expr)
        out_cols.append(expr.cast(target.schema[c].dataType).alias(c))

    deletes = [i for i, cl in enumerate(clauses) if cl.action == "delete"]
    inserts = [i for i, cl in enumerate(clauses) if cl.action == "insert"]
    keep = (F.col("_t").isNotNull() & ~F.col("_action").isin(*deletes)) if deletes else F.col("_t").isNotNull()
    if inserts:
        keep = keep | F.col("_action").isin(*inserts)
    return joined.filter(keep).select(*out_cols)


def tcol(name: str) -> Column:
    """Target column inside merge conditions and assignments."""
    return F.col(f"`t.{name}`")


def scol(name: str) -> Column:
    """Source column inside merge conditions and assignments."""
    return F.col(f"`s.{name}`")


def update(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE df SET ... WHERE where.  Right-hand sides see the old row; a null
    predicate leaves the row unchanged."""
    hit = F.coalesce(where, F.lit(False))
    return df.select(*[
        (F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
         if c in assignments else F.col(c))
        for c in df.columns])


def delete(df: DataFrame, where: Column) -> DataFrame:
    """DELETE FROM df WHERE where.  Rows where the predicate is null stay."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def replace_where(target: DataFrame, new: DataFrame, where: Column,
                  check: bool = True) -> DataFrame:
    """Replace the slice of ``target`` where ``where`` holds by ``new``.

    With ``check``, any row of ``new`` outside the slice rejects the whole write
    (``ReplaceWhereError``) and the target is returned unchanged by the caller.
    """
    if check:
        outside = new.filter(~F.coalesce(where, F.lit(False))).limit(1).count()
        if outside:
            raise ReplaceWhereError("new rows fall outside the replaced slice")
    kept = target.filter(~F.coalesce(where, F.lit(False)))
    return kept.unionByName(new.select(*target.columns))


def append(target: DataFrame, new: DataFrame, merge_schema: bool = False) -> DataFrame:
    """Append ``new`` to ``target``.

    Without ``merge_schema`` the column sets and types must be equal.  With it, new
    columns are added (null on old rows); a column present in both must keep its
    type.
    """
    tschema = {f.name: f.dataType for f in target.schema.fields}
    nschema = {f.name: f.dataType for f in new.schema.fields}
    for name, dtype in nschema.items():
        if name in tschema and tschema[name] != dtype:
            raise SchemaMismatchError(f"column {name} changes type {tschema[name]} -> {dtype}")
    extra = [n for n in nschema if n not in tschema]
    missing = [n for n in tschema if n not in nschema]
    if not merge_schema and (extra or missing):
        raise SchemaMismatchError(f"schema mismatch: new columns {extra}, missing columns {missing}")
    if missing and merge_schema:
        raise SchemaMismatchError(f"appended rows lack columns {missing}")
    return target.unionByName(new, allowMissingColumns=True)


def constraint_report(df: DataFrame, rules: Mapping[str, Column],
                      order: Sequence[str] | None = None) -> DataFrame:
    """Violations per rule in a single pass: one ``count_if`` per rule, then unpivot.

    A rule is a predicate that holds for good rows; a row violates it when the
    predicate is false or null.
    """
    names = list(order) if order else list(rules)
    aggs = [F.count_if(~F.coalesce(rules[n], F.lit(False))).alias(n) for n in names]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return (wide.selectExpr(f"stack({len(names)}, {stack}) AS (rule, violations)")
                .withColumn("violations", F.col("violations").cast(T.LongType()))
                .withColumn("passes", F.col("violations") == 0))
