"""Foreign-key checks: orphan child rows per declared constraint.

Child and parent columns pair by position. A child row whose key parts are
all non-NULL and match no parent row is an orphan; rows with a NULL part are
exempt. Counting first groups the child keys (a partial aggregate, so a hot
key such as one template used by a tenth of all rows collapses on every
executor before the shuffle), then anti-joins the distinct keys with the
parent's distinct keys and sums the counts. No child row is moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.operators.compare import row_changes
from tablesync.operators.incremental import BROADCAST_KEY_LIMIT


def _no_null(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _parent_keys(parent: DataFrame, parent_cols: list[str], names: list[str]) -> DataFrame:
    return parent.select(*[F.col(p).alias(n) for p, n in zip(parent_cols, names)]).distinct()


def _match(child: DataFrame, parents: DataFrame, names: list[str], child_cols: list[str]):
    return reduce(lambda a, b: a & b, [child[c] == parents[n] for c, n in zip(child_cols, names)])


def orphan_count(child: DataFrame, parent: DataFrame, child_cols: list[str],
                 parent_cols: list[str]) -> DataFrame:
    """One row, ``orphan_rows``: child rows with no parent (0 when none)."""
    names = [f"_p{i}" for i in range(len(parent_cols))]
    keys = (child.where(_no_null(child_cols))
                 .groupBy(*child_cols).agg(F.count(F.lit(1)).alias("_n")))
    parents = _parent_keys(parent, parent_cols, names)
    orphans = keys.join(parents, _match(keys, parents, names, child_cols), "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def orphan_rows(child: DataFrame, parent: DataFrame, child_cols: list[str],
                parent_cols: list[str]) -> DataFrame:
    """The child rows that break the foreign key.

    The orphan key values are found first from grouped keys, so the join
    that returns the rows probes a key set that adaptive execution can
    broadcast when it is small.
    """
    names = [f"_p{i}" for i in range(len(parent_cols))]
    keys = child.where(_no_null(child_cols)).select(*child_cols).distinct()
    parents = _parent_keys(parent, parent_cols, names)
    orphan_keys = keys.join(parents, _match(keys, parents, names, child_cols), "left_anti")
    return child.join(orphan_keys, child_cols, "left_semi")


def turned_keys(child: tuple[DataFrame, DataFrame], parent: tuple[DataFrame, DataFrame],
                child_cols: list[str], parent_cols: list[str]) -> DataFrame:
    """Foreign-key values whose child rows were or are orphans: ``(child_cols..., appeared, resolved, is_open)``.

    ``child`` and ``parent`` are the tables before and after a change. If a value's parent came or went, or only one of the two
    child tables has it, the numbers of child rows tell which orphans appeared and were resolved. Values that had no parent
    at either time, but child rows at both, are open: see :func:`orphan_changes`. Only keys are shuffled, as partial sums.
    """
    def side(rows: DataFrame, cols: list[str], **marks: int) -> DataFrame:
        keys = rows.select(*[F.col(c).alias(n) for c, n in zip(cols, child_cols)]).where(_no_null(child_cols))
        return keys.select("*", *[F.lit(marks.get(m, 0)).alias(m) for m in ("_parent", "_was", "_is")])

    sides = [side(parent[0], parent_cols, _parent=1), side(parent[1], parent_cols, _parent=2),
             side(child[0], child_cols, _was=1), side(child[1], child_cols, _is=1)]
    found = reduce(DataFrame.unionByName, sides).groupBy(*child_cols).agg(
        F.bit_or("_parent").alias("_parent"), F.sum("_was").alias("_was"), F.sum("_is").alias("_is"))
    is_open, none = F.expr("_parent = 0 AND _was > 0 AND _is > 0"), F.lit(0).cast("long")
    return found.where("_parent < 3 AND _was + _is > 0").select(
        *child_cols, F.when(~is_open & F.expr("_parent & 2 = 0"), F.col("_is")).otherwise(none).alias("appeared"),
        F.when(~is_open & F.expr("_parent & 1 = 0"), F.col("_was")).otherwise(none).alias("resolved"), is_open.alias("is_open"))


def orphan_changes(turned: DataFrame, child: tuple[DataFrame, DataFrame], child_cols: list[str]) -> DataFrame:
    """Which orphans a change of child and parent brought or resolved: one row, ``(appeared, resolved)``.

    ``turned`` is the saved result of :func:`turned_keys`. Of its open values, the child rows themselves are compared, since
    an orphan that stayed has neither appeared nor been resolved. Where those values fit a broadcast, no other row is
    shuffled; else, fingerprints of all rows are.
    """
    opened, parts = turned.where("is_open").select(*child_cols), [turned.select("appeared", "resolved")]
    size = sum((F.octet_length(F.col(c).cast("string")) + 16 for c in child_cols), F.lit(0))
    needed = opened.agg(F.sum(size)).first()[0]
    if needed and child[0] is not child[1]:
        if needed <= BROADCAST_KEY_LIMIT:
            changes = row_changes(*[rows.join(F.broadcast(opened), child_cols, "left_semi") for rows in child], child_cols)
        else:
            changes = row_changes(*child, child_cols).join(opened, child_cols, "left_semi")
        parts.append(changes.select(F.col("added").alias("appeared"), F.col("removed").alias("resolved")))
    return reduce(DataFrame.unionByName, parts).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("appeared", "resolved")])


def check_foreign_keys(tables: dict[str, DataFrame], declarations: list[dict]) -> DataFrame:
    """Orphan counts for every trusted declaration whose tables are present.

    ``declarations`` are rows of a foreign-key table (constraint_name,
    child_table, child_cols, parent_table, parent_cols, trusted); there are
    as many as the schema declares, not as many as the data has rows.
    Returns ``(constraint_name, child_table, parent_table, orphan_rows)``.
    """
    spark = next(iter(tables.values())).sparkSession if tables else None
    lowered = {k.lower(): v for k, v in tables.items()}
    parts = []
    for d in declarations:
        if d.get("trusted") is not True:
            continue
        child, parent = lowered.get(d["child_table"].lower()), lowered.get(d["parent_table"].lower())
        if child is None or parent is None:
            continue
        if len(d["child_cols"]) != len(d["parent_cols"]):
            raise ValueError(f"{d['constraint_name']}: column lists differ in length")
        parts.append(orphan_count(child, parent, list(d["child_cols"]), list(d["parent_cols"]))
                     .select(F.lit(d["constraint_name"]).alias("constraint_name"),
                             F.lit(d["child_table"]).alias("child_table"),
                             F.lit(d["parent_table"]).alias("parent_table"), "orphan_rows"))
    if not parts:
        if spark is None:
            raise ValueError("no tables given")
        return spark.createDataFrame([], "constraint_name string, child_table string, "
                                         "parent_table string, orphan_rows bigint")
    return reduce(DataFrame.unionByName, parts)
