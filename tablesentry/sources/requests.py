"""Raw check requests: JSON bodies parsed and validated against the request schema.

Fields: ``project_id``, ``dataset``, ``table`` (required JSON strings, kept
exactly), ``lookback_days`` (optional, default 7; an integer, an
integer-valued number or a string holding an integer, within 1..90) and
``null_rate_threshold`` (optional, default 0.05; a number or numeric string
within 0..1). An explicit JSON null is invalid for every field; unknown
fields are ignored, and of a repeated field the last value counts. Parsing uses Spark's VARIANT type, so JSON types are
checked exactly, row by row inside the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_LOOKBACK_DAYS, MAX_LOOKBACK_DAYS, MIN_LOOKBACK_DAYS, NULL_RATE_WARNING

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: parsed values when valid, else a reason naming a failing field.

    The body is parsed once; each field is then read from the parsed value
    and checked in its own projection, so no expression repeats the parse.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # As the only element of an array: text or a second value after the object makes it invalid.
    one = requests.select("request_id", F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).alias("v"), "body")
    alone = F.variant_get("v", "$[1]", "variant").isNull() & F.col("body").rlike(r"\}\s*$")
    parsed = one.select("request_id", F.when(alone, F.variant_get("v", "$[0]", "variant")).alias("v"))
    v = F.col("v")
    fields = ["project_id", "dataset", "table", "lookback_days", "null_rate_threshold"]
    located = parsed.select(
        "request_id",
        (v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")).alias("is_object"),
        *[F.variant_get(v, f"$.{name}", "variant").alias(f"val_{name}") for name in fields],
    )
    typed = located.select(
        "request_id",
        "is_object",
        *[F.col(f"val_{name}").isNotNull().alias(f"has_{name}") for name in fields],
        *[F.schema_of_variant(F.col(f"val_{name}")).alias(f"kind_{name}") for name in fields],
        *[F.try_variant_get(F.col(f"val_{name}"), "$", "string").alias(f"text_{name}") for name in fields],
        *[
            F.try_variant_get(F.col(f"val_{name}"), "$", "double").alias(f"num_{name}")
            for name in ("lookback_days", "null_rate_threshold")
        ],
    )

    def kind(name: str) -> Column:
        return F.col(f"kind_{name}")

    lb_num, lb_text = F.col("num_lookback_days"), F.col("text_lookback_days")
    lookback = F.when(_is_number(kind("lookback_days")) & (F.floor(lb_num) == lb_num), lb_num).when(
        (kind("lookback_days") == F.lit("STRING")) & lb_text.rlike(_INTEGER_TEXT), lb_text.cast("double")
    )
    th_num, th_text = F.col("num_null_rate_threshold"), F.trim(F.col("text_null_rate_threshold"))
    threshold = F.when(_is_number(kind("null_rate_threshold")), th_num).when(
        (kind("null_rate_threshold") == F.lit("STRING")) & th_text.rlike(_NUMBER_TEXT), th_text.cast("double")
    )
    values = typed.select(
        "request_id",
        "is_object",
        *[
            (F.col(f"has_{name}") & (kind(name) == F.lit("STRING"))).alias(f"ok_{name}")
            for name in ("project_id", "dataset", "table")
        ],
        "has_lookback_days",
        "has_null_rate_threshold",
        lookback.alias("lookback"),
        threshold.alias("threshold"),
        "text_project_id",
        "text_dataset",
        "text_table",
    )
    lookback_ok = ~F.col("has_lookback_days") | (
        F.col("lookback").isNotNull()
        & (F.col("lookback") >= MIN_LOOKBACK_DAYS)
        & (F.col("lookback") <= MAX_LOOKBACK_DAYS)
    )
    threshold_ok = ~F.col("has_null_rate_threshold") | (
        F.col("threshold").isNotNull() & (F.col("threshold") >= 0.0) & (F.col("threshold") <= 1.0)
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("body"))
        .when(~F.col("ok_project_id"), F.lit("project_id"))
        .when(~F.col("ok_dataset"), F.lit("dataset"))
        .when(~F.col("ok_table"), F.lit("table"))
        .when(~lookback_ok, F.lit("lookback_days"))
        .when(~threshold_ok, F.lit("null_rate_threshold"))
    )
    graded = values.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull()
    lookback_days = F.when(F.col("has_lookback_days"), F.col("lookback")).otherwise(F.lit(DEFAULT_LOOKBACK_DAYS))
    null_bound = F.when(F.col("has_null_rate_threshold"), F.col("threshold")).otherwise(F.lit(NULL_RATE_WARNING))
    return graded.select(
        "request_id",
        valid.alias("valid"),
        F.when(valid, F.col("text_project_id")).alias("project_id"),
        F.when(valid, F.col("text_dataset")).alias("dataset"),
        F.when(valid, F.col("text_table")).alias("table_name"),
        F.when(valid, lookback_days).cast("int").alias("lookback_days"),
        F.when(valid, null_bound).cast("double").alias("null_rate_threshold"),
        "reason",
    )
