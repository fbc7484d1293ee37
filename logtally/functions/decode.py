"""Declared-schema decoding of log-bus envelopes.

A record's ``value`` is one JSON object ``{"headers": {...}, "logs": {...}}``.
Jobs declare the handful of fields they need; everything else in the payload
is ignored, which keeps the parse narrow.

Decoding rules:

* A NULL, empty or blank value is skipped (never an error).
* The value must be one JSON object, with nothing but white space around it,
  whose ``headers`` and ``logs`` are objects or absent; anything else makes the
  record undecodable.
* Field names match exactly.  An absent field or JSON null gives NULL.
* An INT / BIGINT field takes a JSON integer in range or a string holding
  one (optional sign, digits, surrounding white space); any other value makes
  the record undecodable.
* A STRING field keeps a JSON string with escapes resolved; other JSON values
  become their JSON text.

All leaves are read as text by one ``from_json`` call with a corrupt-record
column, then typed with built-in casts, so the whole decode stays inside
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
CORRUPT = "_corrupt_record"
ENVELOPE = "_envelope"
STATUS = "_decode_status"
# An object followed by a closing bracket, or a value that is no object.
MAY_CLOSE = r"\}\s*\]|^\s*[^\s{]"

# Decode outcomes carried in the status column (NULL means decodable).
EMPTY = "empty"
MALFORMED = "malformed"
BAD_TYPE = "bad_type"

_TYPES = {"int": "int", "bigint": "bigint", "string": "string"}


@dataclass(frozen=True)
class Field:
    """One declared field: ``part`` is ``headers`` or ``logs``."""

    part: str
    name: str
    type: str = "string"
    alias: str | None = None

    @property
    def column(self) -> str:
        return self.alias or self.name


def fields(*specs: str) -> tuple[Field, ...]:
    """Parse ``"logs.mtime:int"`` or ``"headers.app_id:int as app_id"`` specs."""
    out = []
    for spec in specs:
        alias = None
        text = spec.strip()
        if " as " in text:
            text, alias = (s.strip() for s in text.split(" as ", 1))
        path, _, typ = text.partition(":")
        part, _, name = path.partition(".")
        typ = typ or "string"
        if part not in ("headers", "logs") or not name or typ not in _TYPES:
            raise ValueError(f"bad field spec {spec!r}")
        out.append(Field(part, name, typ, alias))
    names = [f.column for f in out]
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate output columns in {names}")
    return tuple(out)


def envelope_schema(declared: tuple[Field, ...]) -> StructType:
    """All declared leaves as text, plus the corrupt-record column."""
    parts = {"headers": [], "logs": []}
    for f in declared:
        if f.name not in [s.name for s in parts[f.part]]:
            parts[f.part].append(StructField(f.name, StringType()))
    # An object-typed part is always declared so a non-object headers/logs is caught.
    for part in ("headers", "logs"):
        if not parts[part]:
            parts[part].append(StructField("log_name" if part == "headers" else "mtime", StringType()))
    return StructType(
        [
            StructField("headers", StructType(parts["headers"])),
            StructField("logs", StructType(parts["logs"])),
            StructField(CORRUPT, StringType()),
        ]
    )


JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def one_value(text: Column) -> Column:
    """The text, or one that is no JSON where more follows the first JSON value (the parser ignores what follows).

    Inside brackets the text must be one element at most.  What follows the value could close the
    brackets itself, so a text where that may have happened must be a member's value inside braces too.
    """
    values = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    member = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = values.isin(0, 1) & (~text.rlike(MAY_CLOSE) | member.isNotNull())
    return F.when(text.isNull() | F.coalesce(alone, F.lit(False)), text).otherwise(F.lit("!"))


def parse_envelope(value: Column, declared: tuple[Field, ...]) -> Column:
    return F.from_json(one_value(value), envelope_schema(declared), JSON_OPTIONS)


def int_from_text(raw: Column, typ: str = "int") -> Column:
    """JSON integer text (or quoted integer) to INT/BIGINT; NULL when it does not fit."""
    return F.when(raw.rlike(INT_TEXT), raw.try_cast(typ))


def typed_leaf(env: Column, f: Field) -> Column:
    raw = env[f.part][f.name]
    if f.type == "string":
        return raw
    return int_from_text(raw, f.type)


def bad_leaf(env: Column, f: Field) -> Column:
    raw = env[f.part][f.name]
    if f.type == "string":
        return F.lit(False)
    return raw.isNotNull() & int_from_text(raw, f.type).isNull()


def with_decoded(df: DataFrame, declared: tuple[Field, ...], value_col: str = "value") -> DataFrame:
    """Add the typed declared fields and a status column (NULL when decodable).

    The envelope is produced by a one-element ``inline`` so the optimizer cannot
    copy the ``from_json`` call into every later filter: each value is parsed once.
    """
    parsed = df.select(
        *df.columns,
        F.inline(F.array(F.struct(parse_envelope(F.col(value_col), declared).alias(ENVELOPE)))),
    )
    env = F.col(ENVELOPE)
    bad_any = F.lit(False)
    for f in declared:
        if f.type != "string":
            bad_any = bad_any | bad_leaf(env, f)
    status = (
        F.when(env.isNull(), F.lit(EMPTY))
        .when(env[CORRUPT].isNotNull(), F.lit(MALFORMED))
        .when(bad_any, F.lit(BAD_TYPE))
    )
    return parsed.select(
        *df.columns,
        *[typed_leaf(env, f).alias(f.column) for f in declared],
        status.alias(STATUS),
    )


def decode_records(
    df: DataFrame,
    declared: tuple[Field, ...],
    ignore_parse_errors: bool = True,
    value_col: str = "value",
) -> DataFrame:
    """Keep decodable records with their typed fields.

    Blank values are always skipped.  Undecodable records are skipped when
    ``ignore_parse_errors`` is true; otherwise the first one fails the job.
    """
    out = with_decoded(df, declared, value_col)
    status = F.col(STATUS)
    if ignore_parse_errors:
        keep = status.isNull()
    else:
        keep = F.when(
            status.isin(MALFORMED, BAD_TYPE),
            F.raise_error(F.concat(F.lit("undecodable log record: "), F.coalesce(F.col(value_col), F.lit("")))),
        ).otherwise(status.isNull())
    return out.filter(keep).drop(STATUS)


def require_fields(df: DataFrame, declared: tuple[Field, ...], value_col: str = "value") -> DataFrame:
    """Fail the job at the first JSON object that lacks a declared field by name; JSON null is present."""
    lacking = []
    for part in ("headers", "logs"):
        names = F.array(*[F.lit(f.name) for f in declared if f.part == part]).cast("array<string>")
        present = F.json_object_keys(F.get_json_object(value_col, f"$.{part}"))
        lacking.append(F.when(present.isNotNull(), F.array_except(names, present)).otherwise(F.array().cast("array<string>")))
    missing = F.concat(*lacking)
    text = F.concat(F.lit("missing fields "), F.array_join(missing, ", "), F.lit(" in log record: "), F.col(value_col))
    return df.filter(F.when(F.size(missing) > 0, F.raise_error(text).cast("boolean")).otherwise(F.lit(True)))


def is_json(value: Column) -> Column:
    """True when the text parses as JSON of any kind."""
    return F.try_parse_json(one_value(value)).isNotNull()
