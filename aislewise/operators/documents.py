"""Parse raw bulk-load documents into search log rows, entirely inside the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.planning import with_optimizer_barrier
from aislewise.sources.schemas import SEARCHES

INDEXED = "indexed"
MALFORMED = "malformed"
BAD_TIME = "bad_time"

_TEXT_FIELDS = ("user_id", "search_query", "category")
_CLICKS_FIELD = "clicked_product_ids"
_FIELDS = (*_TEXT_FIELDS, _CLICKS_FIELD, "timestamp")
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each row's JSON ``body``, adding a ``status`` and the five search log columns.

    The search is read from the body's ``_source`` object. Missing and null fields become null,
    unknown fields are ignored, integers in text fields are cast to strings and a single clicked ID
    is wrapped in an array. The status is 'malformed' if the body is invalid JSON, lacks ``_source``
    or has a field of the wrong type, and 'bad_time' if the timestamp is not a valid ISO timestamp
    without a time zone. The search log columns are populated only for 'indexed' rows.

    For duplicate JSON keys, the last value is used. Spark supports this only through a config
    setting, which this function enables on the DataFrame's session.
    """
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    values = {name: _parse_text(name) for name in _TEXT_FIELDS}
    values |= {_CLICKS_FIELD: _parse_clicks(), "search_time": _parse_timestamp()}
    parsed = (
        _with_source(documents)
        .withColumn(
            "_types", F.struct(*(_type_of(name).alias(name) for name in _FIELDS))
        )
        .withColumn(
            "_values",
            with_optimizer_barrier(F.struct(*(v.alias(n) for n, v in values.items()))),
        )
    )

    def has_parse_error(source_field: str, parsed_field: str) -> Column:
        return F.col("_values")[parsed_field].isNull() & ~_has_type(
            source_field, "VOID"
        )

    is_malformed = F.col("_source").isNull()
    for name in (*_TEXT_FIELDS, _CLICKS_FIELD):
        is_malformed |= has_parse_error(name, name)
    status = F.when(is_malformed, MALFORMED).when(
        has_parse_error("timestamp", "search_time"), BAD_TIME
    )
    is_indexed = F.col("status") == INDEXED
    return parsed.withColumn("status", status.otherwise(INDEXED)).select(
        *documents.columns,
        "status",
        *(
            F.when(is_indexed, F.col("_values")[name]).alias(name)
            for name in SEARCHES.columns
        ),
    )


def _with_source(documents: DataFrame) -> DataFrame:
    """Add ``_source`` as a struct of variants; null unless the body is one object containing it.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the body
    is wrapped in an array whose second element must be a sentinel holding the body's own digest,
    which the body itself cannot contain.
    """
    digest = F.md5("body")
    wrapped = F.concat(F.lit("["), "body", F.lit(',{"end":"'), digest, F.lit('"}]'))
    fields = ", ".join(f"`{name}`: variant" for name in _FIELDS)
    schema = f"array<struct<_source: struct<{fields}>, `end`: string>>"
    parsed = F.try_variant_get(F.try_parse_json(wrapped), "$", schema)
    is_fully_parsed = F.get("_parsed", 1)["end"] == digest
    return documents.withColumn("_parsed", with_optimizer_barrier(parsed)).withColumn(
        "_source", F.when(is_fully_parsed, F.get("_parsed", 0)["_source"])
    )


def _type_of(field: str) -> Column:
    return F.coalesce(F.schema_of_variant(F.col("_source")[field]), F.lit("VOID"))


def _has_type(field: str, *types: str) -> Column:
    return F.col("_types")[field].isin(*types)


def _cast_field(field: str, data_type: str) -> Column:
    return F.col("_source")[field].try_cast(data_type)


def _parse_text(field: str) -> Column:
    """Parse a string or integer field as a string, returning null for any other type.

    Variants don't distinguish integers wider than 64 bits from other numbers, so those are re-read
    from the raw JSON.
    """
    raw_value = F.get_json_object("body", f"$._source.{field}")
    return F.when(
        _has_type(field, "STRING", "BIGINT", "VOID"), _cast_field(field, "string")
    ).when(raw_value.rlike(r"\A-?\d{19,}\z"), raw_value)


def _parse_clicks() -> Column:
    return F.when(
        _has_type(_CLICKS_FIELD, "STRING"),
        F.array(_cast_field(_CLICKS_FIELD, "string")),
    ).when(
        _has_type(_CLICKS_FIELD, "ARRAY<STRING>", "ARRAY<VOID>"),
        _cast_field(_CLICKS_FIELD, "array<string>"),
    )


def _parse_timestamp() -> Column:
    raw_timestamp = _cast_field("timestamp", "string")
    return F.when(
        raw_timestamp.rlike(_ISO_TIMESTAMP_PATTERN),
        raw_timestamp.try_cast("timestamp_ntz"),
    )
