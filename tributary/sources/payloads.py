"""Parse JSON records and response pages. Every payload is parsed once, in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    max_by,
    posexplode,
    when,
)

from tributary.functions import json
from tributary.functions.json import Json
from tributary.operators.relational import with_columns_evaluated_once

HTTP_OK = 200


def with_parsed_json(
    df: DataFrame,
    json_col: Column | str,
    output_col: str,
    parse: Callable[[Column], Column] = json.parse_document,
) -> DataFrame:
    """Parse ``json_col`` into the variant column ``output_col``, which is null for invalid JSON.

    Enables the Spark session setting that allows duplicate object keys; the last value is kept.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_columns_evaluated_once(
        df,
        **{output_col: parse(col(json_col) if isinstance(json_col, str) else json_col)}
    )


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse ``payload`` into a ``record`` column, keeping only rows that hold a JSON object."""
    return with_parsed_json(raw, "payload", "record").filter(Json("record").is_object)


def is_valid_response() -> Column:
    """Return whether a response was successful and its ``body`` is valid JSON."""
    is_success = col("http_status") == HTTP_OK
    return when(is_success, json.is_json(col("body"))).otherwise(False)


def parse_pages(raw: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``page`` column, keeping only successful responses with valid JSON.

    Evaluating ``page`` raises an error if the document exceeds the variant size limit. The helpers
    below support pages of any size.
    """
    successful_df = raw.filter(col("http_status") == HTTP_OK)
    parsed_df = with_parsed_json(successful_df, "body", "__page", json.parse_if_fitting)
    valid_df = parsed_df.filter(isnotnull("__page") | json.is_large_json(col("body")))
    return valid_df.withColumn("page", coalesce("__page", json.raise_too_large()))


def get_page_elements(path: str = "") -> Column:
    """Return the array elements at ``path`` in a parsed page of any size, or null if no array."""
    node = Json("__page").at(path)
    large_page_fallback = when(
        isnull("__page"), json.extract_elements("body", *node.keys)
    )
    return large_page_fallback.otherwise(node.elements)


def get_page_field_text(key: str) -> Column:
    """Return the text of a top-level field in a parsed page of any size."""
    return when(isnull("__page"), json.extract_text("body", key)).otherwise(
        Json("__page")[key].text
    )


def explode_page_records(
    pages: DataFrame, path: str = "", with_text: bool = False
) -> DataFrame:
    """Explode the array at ``path`` in each page into rows with ``record`` and ``record_no``.

    Supports pages of any size. ``with_text`` adds ``record_text``, the record's original JSON text.
    """
    keys = path.split(".") if path else []
    records = get_page_elements(path)
    passthrough_cols = [
        name for name in pages.columns if name not in ("body", "page", "__page")
    ]
    if not with_text:
        return pages.select(
            *passthrough_cols, posexplode(records).alias("record_no", "record")
        )
    raw_texts = coalesce(json.extract_raw_elements("body", *keys), array())
    zipped = arrays_zip(records.alias("record"), raw_texts.alias("text"))
    exploded_df = pages.select(
        *passthrough_cols, posexplode(zipped).alias("record_no", "pair")
    )
    return exploded_df.select(
        *passthrough_cols, "record_no", "pair.*"
    ).withColumnRenamed("text", "record_text")


def find_skipped_parents(parents: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Return parents whose child requests got a 403 or 404 and never succeeded, by ``scope_key``.

    ``reason`` is ``forbidden`` (403) or ``missing`` (404), based on the latest such response.
    """
    status = col("http_status")
    reason = when(status == 403, "forbidden").when(status == 404, "missing")
    latest_reason = max_by(reason, when(reason.isNotNull(), col("page_id")))
    skipped_scopes = (
        raw_pages.groupBy("scope_key")
        .agg(when(count_if(status == HTTP_OK) == 0, latest_reason).alias("reason"))
        .dropna()
    )
    return parents.join(skipped_scopes, "scope_key")
