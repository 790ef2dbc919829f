"""Binary and JSON wire encodings.

Numbers exported to Kafka-style consumers are fixed-width big-endian two's
complement bytes, built from ``hex`` so they stay in generated code.  JSON
decoding validates with ``try_parse_json`` (strict JSON: no single quotes,
no duplicate keys) and reads every field by its JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
WIRE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def long_bytes(x: Column) -> Column:
    """8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(x.cast("long")), 16, "0"))


def int_bytes(x: Column) -> Column:
    """4 bytes, big-endian two's complement; the caller keeps x inside 32 bits."""
    return F.unhex(F.substring(F.lpad(F.hex(x.cast("long")), 16, "0"), 9, 8))


def fits_int(x: Column) -> Column:
    return x.between(-2147483648, 2147483647)


def utf8(c: Column) -> Column:
    return F.encode(c, "UTF-8")


def wire_time(ts: Column) -> Column:
    """A timestamp as wire text ``yyyy-MM-ddTHH:mm:ss`` (session time zone, UTC)."""
    return F.date_format(ts, WIRE_TIME_FORMAT)


def to_wire_json(fields: dict[str, Column]) -> Column:
    """JSON object text with the given field names; nulls are written, not dropped."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]),
                     {"ignoreNullFields": "false", "timestampFormat": WIRE_TIME_FORMAT,
                      "timestampNTZFormat": WIRE_TIME_FORMAT})


class JsonFields:
    """Typed access to the fields of JSON object text.

    ``obj_ok`` is true when the text is exactly one JSON object (white space
    around it allowed).  Field readers return ``(value, ok)`` pairs where
    ``ok`` is false when the field holds something its type cannot take.

    ``JsonFields.prepared`` parses the text once into a variant column and
    reads each field's JSON type and text once into columns, so long
    validation expressions stay small enough for generated code.
    """

    def __init__(self, text: Column, var: Column | None = None, obj: Column | None = None,
                 kinds: dict[str, Column] | None = None, texts: dict[str, Column] | None = None):
        self.text = text
        self.var = var if var is not None else F.try_parse_json(text)
        self._kinds = kinds or {}
        self._texts = texts or {}
        trimmed = F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
        top = obj if obj is not None else F.schema_of_variant(self.var)
        self.obj_ok = F.coalesce(F.startswith(top, F.lit("OBJECT"))
                                 & trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))

    @classmethod
    def prepared(cls, df: DataFrame, text: str, paths: list[str]) -> tuple[DataFrame, "JsonFields"]:
        var = F.try_parse_json(F.col(text))
        df = df.withColumn("_jv", var)
        probe = cls(F.col(text), F.col("_jv"))
        extra = {"_jo": F.schema_of_variant(F.col("_jv"))}
        for i, p in enumerate(paths):
            extra[f"_jk{i}"] = probe.kind(p)
            extra[f"_jt{i}"] = F.try_variant_get(F.col("_jv"), probe._path(p), "string")
        df = df.withColumns(extra)
        return df, cls(F.col(text), F.col("_jv"), F.col("_jo"),
                       {p: F.col(f"_jk{i}") for i, p in enumerate(paths)},
                       {p: F.col(f"_jt{i}") for i, p in enumerate(paths)})

    @staticmethod
    def helper_columns(df: DataFrame) -> list[str]:
        return [c for c in df.columns if c in ("_jv", "_jo") or c.startswith(("_jk", "_jt"))]

    def _path(self, name: str) -> str:
        return "$." + ".".join(f"['{p}']" if not p.isidentifier() else p for p in name.split("."))

    def kind(self, name: str) -> Column:
        if name in self._kinds:
            return self._kinds[name]
        return F.schema_of_variant(F.try_variant_get(self.var, self._path(name), "variant"))

    def text_of(self, name: str) -> Column:
        if name in self._texts:
            return self._texts[name]
        return F.try_variant_get(self.var, self._path(name), "string")

    def keys(self) -> Column:
        return F.json_object_keys(self.text)

    def string(self, name: str) -> tuple[Column, Column]:
        """Strings as written; numbers and booleans as their text; null if missing."""
        v = self.text_of(name)
        kind = self.kind(name)
        ok = kind.isNull() | ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
        return v, ok

    def integer(self, name: str, spark_type: str = "int") -> tuple[Column, Column]:
        """A JSON integer or a string of digits; missing or null gives 0."""
        kind = self.kind(name)
        text = self.text_of(name)
        is_int = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        is_frac = kind.startswith("DECIMAL(") | kind.isin("DOUBLE", "FLOAT")
        is_text = (kind == "STRING") & text.rlike(INTEGER_TEXT)
        # Fractional numbers are truncated towards zero, as Java int binding does.
        frac = F.try_variant_get(self.var, self._path(name), "double")
        value = F.when(kind.isNull() | (kind == "VOID"), F.lit(0).cast(spark_type)) \
                 .when(is_int | is_text, F.trim(text).try_cast(spark_type)) \
                 .when(is_frac & frac.between(-9.2e18, 9.2e18), frac.try_cast(spark_type))
        ok = kind.isNull() | (kind == "VOID") | ((is_int | is_text | is_frac) & value.isNotNull())
        return value, ok

    def double(self, name: str) -> tuple[Column, Column]:
        kind = self.kind(name)
        value = F.try_variant_get(self.var, self._path(name), "double")
        ok = kind.isNull() | (kind == "VOID") | value.isNotNull()
        return value, ok

    def timestamp(self, name: str) -> tuple[Column, Column]:
        """Wire time text read as UTC; null if missing; other text is invalid."""
        kind = self.kind(name)
        text = self.text_of(name)
        value = F.try_to_timestamp(text, F.lit(WIRE_TIME_FORMAT))
        ok = kind.isNull() | (kind == "VOID") | \
            ((kind == "STRING") & text.rlike(WIRE_TIME_PATTERN) & value.isNotNull())
        return F.when(ok, value), ok

    def is_object(self, name: str) -> Column:
        kind = self.kind(name)
        return F.coalesce(kind.startswith("OBJECT"), F.lit(False))


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Reason text of the first failing check, or null when all pass."""
    expr = None
    if not checks:
        return F.lit(None).cast("string")
    for reason, ok in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(
            expr if expr is not None else F.lit(None).cast("string"))
    return expr


def fail_on(reason: Column, what: str = "record") -> Column:
    """Raise a task error for the first row with a reason (for jobs that must stop on bad input)."""
    return F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit(f"undecodable {what}: "), reason))) \
        .otherwise(reason)
