"""Object names of the form ``[server].[database].[schema].[table]``.

A name has up to four dot-separated parts, read from the right: table,
schema, database, server. A part is either bracketed -- dots inside are
literal and ``]]`` stands for ``]`` -- or plain text up to the next dot.
Everything here is a Column expression, so names are split on the executors
inside whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The hub's own database: the default for names without a database part.
HUB_DATABASE = "replica"

# One name part: a bracketed identifier or plain text, starting the name or
# following a dot, and ending at a dot or the end of the name.
_PART_PATTERN = r"(?:^|(?<=\.))(\[(?:[^\]]|\]\])*\]|[^.]*)(?=\.|$)"


def split_name_text(name: str | None, default_database: str = HUB_DATABASE) -> dict[str, str | None]:
    """The same split for one name held by the Spark driver (orchestration, not data).

    Returns ``{"server", "database", "schema", "table"}`` exactly as
    :func:`name_parts` computes them on the executors.
    """
    parts = [m.group(1) for m in re.finditer(_PART_PATTERN, name)] if name is not None else []

    def unquote(idx: int) -> str | None:
        if idx > len(parts):
            return None
        raw = parts[-idx]
        value = raw[1:-1].replace("]]", "]") if len(raw) >= 2 and raw[0] == "[" and raw[-1] == "]" else raw
        return value or None

    return {"server": unquote(4), "database": unquote(3) or default_database,
            "schema": unquote(2), "table": unquote(1)}


def split_name(name: Column) -> Column:
    """The raw parts of an object name, left to right, brackets still on."""
    return F.regexp_extract_all(name, F.lit(_PART_PATTERN), 1)


def parts_of(parts: Column, default_database: str = HUB_DATABASE) -> Column:
    """A struct (server, database, schema, table) from :func:`split_name`'s array.

    An absent or empty database defaults to ``default_database``; an absent
    or empty server or schema is NULL.
    """
    def unquote(idx: int) -> Column:
        raw = F.try_element_at(parts, F.lit(-idx))
        bracketed = raw.startswith("[") & raw.endswith("]") & (F.length(raw) >= 2)
        inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), r"\]\]", "]")
        value = F.when(bracketed, inner).otherwise(raw)
        return F.when(value != "", value)

    return F.struct(
        unquote(4).alias("server"),
        F.coalesce(unquote(3), F.lit(default_database)).alias("database"),
        unquote(2).alias("schema"),
        unquote(1).alias("table"),
    )


def name_parts(name: Column, default_database: str = HUB_DATABASE) -> Column:
    """Split an object name into a struct (server, database, schema, table).

    A NULL name gives NULL parts, except the database, which takes the default.
    """
    return parts_of(split_name(name), default_database)


def with_name_parts(df: DataFrame, name_col: str, prefix: str,
                    default_database: str = HUB_DATABASE) -> DataFrame:
    """``df`` with ``<prefix>_server``, ``_database``, ``_schema`` and ``_table`` columns.

    The name is split once per row and the parts are read from that array.
    """
    split = df.select("*", split_name(F.col(name_col)).alias(f"_{prefix}_parts"))
    p = parts_of(F.col(f"_{prefix}_parts"), default_database)
    return split.select(*[F.col(f"`{c}`") for c in df.columns],
                        *[p[k].alias(f"{prefix}_{k}") for k in ("server", "database", "schema", "table")])


def database_pair_label(target_server: Column, target_database: Column,
                        source_server: Column, source_database: Column) -> Column:
    """``tserver.tdb <= sserver.sdb``, with an empty string for a local server."""
    return F.concat(F.coalesce(target_server, F.lit("")), F.lit("."), target_database,
                    F.lit(" <= "),
                    F.coalesce(source_server, F.lit("")), F.lit("."), source_database)
