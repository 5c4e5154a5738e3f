"""Editable form responses, with answers nested under pages and questions."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    flatten,
    inline,
    posexplode_outer,
    struct,
    transform,
    when,
)

from tributary.functions.coerce import EXACT, Field, has_fields, project
from tributary.functions.json import Json
from tributary.functions.text import DECIMAL, matching
from tributary.operators.relational import null_safe_join
from tributary.operators.summaries import describe_numeric_column
from tributary.plans.profile import Profile
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import explode_page_records

_ANSWER_SCHEMA = (
    "struct<choice_id: string, row_id: string, col_id: string, text: string>"
)
_QUESTION_SCHEMA = f"struct<id: string, answers: array<{_ANSWER_SCHEMA}>>"
_PAGE_SCHEMA = f"struct<id: string, questions: array<{_QUESTION_SCHEMA}>>"

# Type coercion converts empty objects to null at any depth. All other entries are kept, so a
# non-object entry still counts as an answer, with every field null.
_LENIENT_STRUCT_RULES = replace(
    EXACT, is_struct=lambda value: coalesce(has_fields(value), ~value.is_null)
)

RESPONSE_FIELDS = (
    Field("response_id", path="id"),
    Field("modified_at", "timestamp", "date_modified"),
    Field("response_status"),
    Field("metadata", lambda value: when(has_fields(value), value.text)),
    Field("pages", f"array<{_PAGE_SCHEMA}>"),
)


def response_versions(landing: LandingReader) -> DataFrame:
    return explode_page_records(landing.pages("forms.responses"), "data").select(
        col("scope_key").alias("survey_id"),
        *project(Json("record"), RESPONSE_FIELDS, _LENIENT_STRUCT_RULES),
        "page_id",
        "record_no",
    )


RESPONSES = Profile(
    "form_responses",
    response_versions,
    keys=("response_id",),
    cursor="modified_at",
    ties=("page_id", "record_no"),
    required=("response_id", "modified_at"),
)


def _flatten_answers() -> Column:
    """Flatten a response's answers into one array in document order, with page and question IDs."""

    def get_question_answers(page: Column, question: Column) -> Column:
        return transform(
            array_compact(question["answers"]),
            lambda answer: struct(
                page["id"].alias("form_page_id"),
                question["id"].alias("question_id"),
                answer["choice_id"].alias("choice_id"),
                answer["row_id"].alias("row_id"),
                answer["text"].alias("answer_text"),
            ),
        )

    def get_page_answers(page: Column) -> Column:
        answers_by_question = transform(
            page["questions"], lambda question: get_question_answers(page, question)
        )
        return flatten(array_compact(answers_by_question))

    return flatten(array_compact(transform("pages", get_page_answers)))


def ingest_survey_forms(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest version of each response, and return one row per answer.

    A response without answers still produces one row.
    """
    responses_df = RESPONSES.land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    )
    return (
        responses_df.select(
            "*", posexplode_outer(_flatten_answers()).alias("answer_no", "answer")
        )
        .select(
            "response_id",
            "answer_no",
            "survey_id",
            "modified_at",
            "response_status",
            "answer.*",
        )
        .fillna({"answer_no": 0})
    )


def answer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer counts, percentages and numeric answer statistics per question and choice."""
    question_keys = ["survey_id", "question_id"]
    answers_df = (
        RESPONSES.current(LandingReader(spark, data_dir), "survey_id", "pages")
        .select("survey_id", inline(_flatten_answers()))
        .withColumn("number", matching(col("answer_text"), DECIMAL).try_cast("double"))
    )
    choice_stats_df = describe_numeric_column(
        answers_df, [*question_keys, "choice_id"], "number"
    )
    totals_df = choice_stats_df.groupBy(*question_keys).agg(
        F.sum("count").alias("all_answers")
    )
    return null_safe_join(choice_stats_df, totals_df, question_keys).select(
        *question_keys,
        "choice_id",
        col("count").alias("answer_count"),
        (100 * col("count") / col("all_answers")).alias("percentage"),
        "minimum",
        "maximum",
        "mean",
        "median",
    )
