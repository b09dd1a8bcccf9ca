"""JSON codecs for the posting topic and the three report topics.

Decoding parses each message value once into Spark's ``VARIANT`` type and
reads every field with its JSON type checked, so a string where a number is
due, ``2.0`` for an integer or a malformed date nulls that field alone, while a
value that is not one complete JSON object nulls them all.  The same typed
view tells the quarantine job *why* a message is bad.  All of it stays inside
Spark's native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight fields of a posting message, in the order the producer writes them.
POSTING_FIELDS: list[tuple[str, str]] = [
    ("position", "string"),
    ("company", "string"),
    ("address", "string"),
    ("source", "string"),
    ("query_day", "date"),
    ("min_salary", "double"),
    ("max_salary", "double"),
    ("final_exp", "int"),
]

# Fields of a report message: one dimension per topic and four measures.
REPORT_FIELDS: list[tuple[str, str]] = [
    ("address_cleaned", "string"),
    ("source", "string"),
    ("final_exp", "int"),
    ("min_salary", "double"),
    ("max_salary", "double"),
    ("avg_salary", "double"),
    ("total_jobs", "bigint"),
]

POSTING_TOPIC = "jobs-topic"
# Report topics and the dimension each carries.
REPORT_TOPICS = {
    "address": ("address_report", "address_cleaned"),
    "source": ("source_report", "source"),
    "exp": ("exp_report", "final_exp"),
}

_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# Follows the value inside an array, to tell whether the value ended there.
_END = "end of value"


def parse_value(value: Column) -> Column:
    """The message value as a VARIANT; NULL unless it is exactly one JSON value.

    The parser by itself accepts text after a complete value, so the value is
    parsed as the first item of an array whose second item must be the marker.
    An object that names a field twice is ambiguous and counts as invalid.
    """
    items = F.try_parse_json(F.concat(F.lit("["), value.cast("string"), F.lit(f',"{_END}"]')))
    ended = F.try_variant_get(items, "$[1]", "string") == _END
    return F.when(ended, F.try_variant_get(items, "$[0]", "variant"))


def is_object(parsed: Column) -> Column:
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def _typed(raw: Column, jtype: Column, kind: str) -> Column:
    """A field's value if its JSON type fits ``kind``, else NULL."""
    if kind == "string":
        return F.when(jtype == "STRING", F.try_variant_get(raw, "$", "string"))
    if kind == "date":
        text = F.when(jtype == "STRING", F.try_variant_get(raw, "$", "string"))
        return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))
    if kind in ("int", "bigint"):
        return F.when(jtype.rlike(_INTEGRAL), F.try_variant_get(raw, "$", kind))
    return F.when(jtype.rlike(_NUMERIC), F.try_variant_get(raw, "$", "double"))


def _stage_fields(df: DataFrame, value: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Parse once, then pull each field's raw VARIANT and JSON type into columns.

    Each step is its own projection referencing the previous one by name, so
    the JSON text is parsed once per row however many fields are read.
    """
    staged = df.withColumn("_parsed", parse_value(F.col(value)))
    staged = staged.withColumn("_is_object", is_object(F.col("_parsed")))
    staged = staged.withColumns(
        {f"_raw_{n}": F.when(F.col("_is_object"), F.try_variant_get(F.col("_parsed"), f"$.{n}", "variant"))
         for n, _ in fields}
    )
    return staged.withColumns({f"_type_{n}": F.schema_of_variant(F.col(f"_raw_{n}")) for n, _ in fields})


def _staged_names(fields: list[tuple[str, str]]) -> list[str]:
    return ["_parsed", "_is_object", *[f"_raw_{n}" for n, _ in fields], *[f"_type_{n}" for n, _ in fields]]


def decode(df: DataFrame, fields: list[tuple[str, str]], keep: tuple[str, ...], value: str = "value") -> DataFrame:
    """``keep`` columns plus each field typed; all NULL unless the value is one JSON object.

    The typed fields come out of a one-element ``inline``: a later filter on a
    decoded field then stays above the parse instead of being pushed into it,
    where it would re-parse the JSON once for every field it mentions.
    """
    staged = _stage_fields(df, value, fields)
    typed = [
        _typed(F.col(f"_raw_{n}"), F.col(f"_type_{n}"), kind).cast(kind).alias(n) for n, kind in fields
    ]
    return staged.select(*keep, F.inline(F.array(F.struct(*typed))))


def problems(df: DataFrame, keep: tuple[str, ...], value: str = "value") -> DataFrame:
    """One row per unusable posting message with its reason; clean messages give none.

    not_json: the value is not one complete JSON object; bad_field: a posting
    field holds a JSON value of the wrong type; missing_field: a field is
    absent.  The optional reason is exploded rather than filtered, so the
    check runs once per row over the staged columns instead of being pushed
    down and re-parsing the JSON for every field it reads.
    """
    staged = _stage_fields(df, value, POSTING_FIELDS)
    bad = F.lit(False)
    missing = F.lit(False)
    for name, kind in POSTING_FIELDS:
        raw, jtype = F.col(f"_raw_{name}"), F.col(f"_type_{name}")
        present = raw.isNotNull()
        fits = _typed(raw, jtype, kind).isNotNull()
        bad = bad | (present & (jtype != "VOID") & ~fits)
        missing = missing | ~present
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(bad, F.lit("bad_field"))
        .when(missing, F.lit("missing_field"))
    )
    found = F.filter(F.array(reason), lambda r: r.isNotNull())
    return staged.select(*keep, F.explode(found).alias("reason"))


def posting_to_json(df_cols: dict[str, Column]) -> Column:
    """Encode the eight posting fields; a NULL is written as JSON null."""
    s = F.struct(*[df_cols[name].alias(name) for name, _ in POSTING_FIELDS])
    return F.to_json(s, {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})


def report_to_json(dim: str, dim_col: Column, measures: dict[str, Column]) -> Column:
    """Encode a report row; NULL fields are left out of the object."""
    s = F.struct(dim_col.alias(dim), *[c.alias(n) for n, c in measures.items()])
    return F.to_json(s)


def utf8(c: Column) -> Column:
    return F.encode(c, "UTF-8")
