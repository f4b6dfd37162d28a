"""Projection and type conformance: shaping source rows to a target table.

A copy moves the columns that source and target share by case-insensitive
name, minus exclusions and minus columns the target cannot be written to
(computed columns, row versions). Source-only columns are dropped and
target-only columns are left empty (their default or NULL). Values convert to
the target's types with checked casts, so a value that does not fit fails the
copy instead of turning into NULL or being truncated, whatever the session's
ANSI setting.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types a transport cannot carry natively and that are moved as text.
_TEXT_TRANSPORT_TYPES = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)


@dataclass(frozen=True)
class ColumnPlan:
    """Which columns a copy moves from a source into a target.

    ``copied`` pairs each copied target column with its source column name, in
    target order. ``target_only`` columns receive their default or NULL.
    """

    copied: tuple[tuple[str, str], ...]
    target_only: tuple[str, ...]
    source_only: tuple[str, ...]
    not_writable: tuple[str, ...]
    excluded: tuple[str, ...] = field(default=())

    @property
    def copied_targets(self) -> tuple[str, ...]:
        return tuple(t for t, _ in self.copied)


def plan_columns(source_schema: T.StructType, target_schema: T.StructType,
                 exclude: tuple[str, ...] | list[str] = (),
                 not_writable: tuple[str, ...] | list[str] = ()) -> ColumnPlan:
    """Match columns by case-insensitive name.

    ``exclude`` is an exact, case-insensitive list of names to leave out.
    ``not_writable`` names columns that cannot be written (computed columns or
    row versions, on either side); they are never copied.
    """
    src = {f.name.lower(): f.name for f in source_schema.fields}
    excluded = {e.strip().lower() for e in exclude}
    blocked = {n.lower() for n in not_writable}
    copied, target_only, skipped = [], [], []
    for fld in target_schema.fields:
        key = fld.name.lower()
        if key in src and key not in excluded and key not in blocked:
            copied.append((fld.name, src[key]))
        else:
            target_only.append(fld.name)
            if key in blocked:
                skipped.append(fld.name)
    tgt = {f.name.lower() for f in target_schema.fields}
    source_only = tuple(f.name for f in source_schema.fields if f.name.lower() not in tgt)
    skipped += [f.name for f in source_schema.fields
                if f.name.lower() in blocked and f.name.lower() not in tgt]
    if not copied:
        raise ValueError("source and target share no writable column")
    return ColumnPlan(tuple(copied), tuple(target_only), source_only, tuple(skipped),
                      tuple(e for e in exclude))


def align_columns(source: DataFrame, target_schema: T.StructType,
                  exclude: tuple[str, ...] | list[str] = (),
                  not_writable: tuple[str, ...] | list[str] = (),
                  defaults: dict[str, object] | None = None) -> DataFrame:
    """Source rows with exactly the target's columns, order and types.

    Copied columns carry the source value, converted with a checked cast when
    the types differ; target-only columns take ``defaults[name]`` or NULL. One
    ``select``, so Catalyst prunes the dropped source columns from the scan.
    """
    plan = plan_columns(source.schema, target_schema, exclude, not_writable)
    copied = dict(plan.copied)
    source_types = {f.name: f.dataType for f in source.schema.fields}
    defaults = {k.lower(): v for k, v in (defaults or {}).items()}
    cols = []
    for fld in target_schema.fields:
        if fld.name in copied:
            src = copied[fld.name]
            col = F.col(f"`{src}`")
            if source_types[src] != fld.dataType:
                col = _convert(col, fld.name, source_types[src], fld.dataType)
            cols.append(col.alias(fld.name))
        else:
            value = defaults.get(fld.name.lower())
            cols.append(F.lit(value).cast(fld.dataType).alias(fld.name))
    return source.select(*cols)


_BOUNDED_TEXT = re.compile(r"^\s*(n?var)?char\s*\(\s*(\d+)\s*\)\s*$", re.IGNORECASE)


def _checked_cast(col: Column, name: str, source: T.DataType, type_text: str) -> Column:
    """Cast to a target type, failing on any non-NULL value that does not convert.

    A value that does not fit becomes NULL under ``try_cast`` and is then
    turned into an error, so the copy fails whether or not the session runs
    in ANSI mode. Bounded strings fail when longer than their bound.
    """
    bounded = _BOUNDED_TEXT.match(type_text)
    if bounded:
        limit = int(bounded.group(2))
        text = col.cast("string")
        return F.when(F.length(text) > limit,
                      F.raise_error(F.concat(F.lit(f"value of {name} longer than {limit} characters: "),
                                             F.substring(text, 1, 80)))
                      ).otherwise(text)
    return _convert(col, name, source, T._parse_datatype_string(type_text))


def _convert(col: Column, name: str, source: T.DataType, target: T.DataType) -> Column:
    """``try_cast`` to ``target``, raising an error where a non-NULL value becomes NULL."""
    value = col
    if isinstance(target, T.DecimalType):
        # Text is read with all its digits; rounding it directly would go through a double.
        if isinstance(source, T.StringType):
            value = col.try_cast(T.DecimalType(38, 38 - target.precision + target.scale))
        # Round half away from zero at the target scale before converting to a decimal.
        value = F.round(value, target.scale)
    converted = value.try_cast(target)
    return F.when(col.isNotNull() & converted.isNull(),
                  F.raise_error(F.concat(F.lit(f"value of {name} does not fit {target.simpleString()}: "),
                                         col.cast("string")))
                  ).otherwise(converted)


def conform_types(df: DataFrame, target_types: dict[str, str]) -> DataFrame:
    """Convert each named column to its target type, failing on any misfit.

    ``target_types`` maps column names to type strings such as ``smallint``,
    ``decimal(12,2)`` or ``varchar(55)``. A value that does not convert, and a
    string longer than its bound, fail the copy through ``raise_error``.
    Other columns pass unchanged. Nothing is truncated silently.
    """
    lowered = {k.lower(): v for k, v in target_types.items()}
    cols = []
    for fld in df.schema.fields:
        type_text = lowered.get(fld.name.lower())
        if type_text is None:
            cols.append(F.col(f"`{fld.name}`"))
        else:
            cols.append(_checked_cast(F.col(f"`{fld.name}`"), fld.name, fld.dataType, type_text).alias(fld.name))
    return df.select(*cols)


def stringify_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Render columns a transport cannot carry as text, under the same name.

    Arrays, maps and structs become JSON; binary becomes upper-case hex. With
    ``columns=None`` every such column is rendered. NULL stays NULL.
    """
    wanted = None if columns is None else {c.lower() for c in columns}
    cols = []
    for fld in df.schema.fields:
        col = F.col(f"`{fld.name}`")
        chosen = (wanted is None and isinstance(fld.dataType, _TEXT_TRANSPORT_TYPES)) or \
                 (wanted is not None and fld.name.lower() in wanted)
        if not chosen:
            cols.append(col)
        elif isinstance(fld.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(col).alias(fld.name))
        elif isinstance(fld.dataType, T.BinaryType):
            cols.append(F.hex(col).alias(fld.name))
        else:
            cols.append(col.cast("string").alias(fld.name))
    return df.select(*cols)
