"""Zipped survey exports, whose ``values`` object holds both metadata and answers of mixed types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    map_filter,
    struct,
    to_variant_object,
    when,
)

from tributary.functions.coerce import Field, as_text, as_variant, names
from tributary.functions.json import Json
from tributary.operators.relational import with_columns_evaluated_once
from tributary.plans.profile import Mode, Profile
from tributary.sinks.table import Warehouse
from tributary.sources.files import parse_zipped_json
from tributary.sources.landing import LandingReader
from tributary.streaming.runner import append_output

METADATA_FIELDS = (
    Field("response_id", path="responseId"),
    Field("recorded_at", "timestamp", "recordedDate"),
    Field("progress", "bigint", "progress"),
)
_RECORD_ID = "_recordId"


def _extract_answer_text(value: Json) -> Column:
    """Return the ``textEntry`` field if the value is an object, otherwise the value itself."""
    return when(value.is_object, as_variant(value["textEntry"])).otherwise(
        as_variant(value)
    )


def _metadata(response: Json, key: str) -> Column:
    fallback_keys = [key, _RECORD_ID] if key == "responseId" else [key]
    fallback_values = [
        _extract_answer_text(response["values"][name]) for name in fallback_keys
    ]
    return coalesce(as_variant(response[key]), *fallback_values)


def _extract_answers(response: Json) -> Column:
    def normalize_answer(answer: Json) -> Column:
        text_entry = when(answer.is_object, as_text(answer["textEntry"])).otherwise(
            as_text(answer)
        )
        return struct(
            as_text(answer["choiceId"]).alias("choice_id"),
            as_text(answer["choiceText"]).alias("choice_text"),
            text_entry.alias("text_entry"),
        )

    metadata_keys = [*(field.path for field in METADATA_FIELDS), _RECORD_ID]
    answers = response["values"].each_field(normalize_answer)
    return map_filter(answers, lambda key, _: ~key.isin(metadata_keys))


def exported_responses(landing: LandingReader) -> DataFrame:
    """One row per response, and one without ``response_no`` for an unreadable archive."""
    responses_df = parse_zipped_json(landing.files("survey.responses"), "responses")
    response = Json("element", source="text")
    metadata_struct = struct(
        *(
            _metadata(response, field.path).alias(field.path)
            for field in METADATA_FIELDS
        )
    )
    return with_columns_evaluated_once(
        responses_df, metadata=to_variant_object(metadata_struct)
    ).select(
        "file_id",
        col("element_no").alias("response_no"),
        col("scope_key").alias("survey_id"),
        *(field.column(Json("metadata")) for field in METADATA_FIELDS),
        _extract_answers(response).alias("answers"),
        col("error").alias("__error"),
    )


RESPONSES_PROFILE = Profile(
    "exported_responses", exported_responses, Mode.APPEND, required=("response_no",)
)


def ingest_survey_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the exported responses, and return one row per answer.

    Archives that could not be read are listed in ``unreadable_exports``.
    """

    def select_unreadable_archives(df: DataFrame) -> DataFrame:
        return df.select("file_id", "survey_id", col("__error").alias("error")).dropna()

    warehouse = Warehouse(spark, target)
    error_output = append_output(
        warehouse["unreadable_exports"], select_unreadable_archives
    )
    responses_df = RESPONSES_PROFILE.land(
        LandingReader(spark, data_dir), warehouse, error_output
    )
    return responses_df.select(
        "*", explode_outer("answers").alias("question_id", "answer")
    ).select(
        "file_id",
        "response_no",
        "question_id",
        "survey_id",
        *names(METADATA_FIELDS),
        "answer.*",
    )
