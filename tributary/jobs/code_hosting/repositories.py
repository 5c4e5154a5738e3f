"""Ingest per-repository API pages, each a JSON array; ``scope_key`` is ``owner/name``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tributary.functions.coerce import (
    Field,
    as_object_text,
    names,
    project,
    text_array_converter,
)
from tributary.functions.json import Json
from tributary.functions.text import split_once
from tributary.plans.generic import PagedTable
from tributary.plans.profile import Mode, Profile
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import explode_page_records, find_skipped_parents

ISSUE_FIELDS = (
    Field("issue_number", "bigint", "number"),
    Field("title"),
    Field("state"),
    Field("updated_at", "timestamp"),
    Field("closed_at", "timestamp"),
    Field("author_login", path="user.login"),
    Field("label_names", text_array_converter("name"), "labels"),
    Field("is_pull_request", lambda link: link.is_object, "pull_request"),
)
ISSUE_DETAIL_FIELDS = (
    Field("created_at", "timestamp"),
    Field("body"),
    Field("reactions", "map<string, string>"),
)
COMMIT_FIELDS = (
    Field("sha"),
    Field("commit_message", path="commit.message"),
    Field("author_name", path="commit.author.name"),
    Field("author_email", path="commit.author.email"),
    Field("authored_at", "timestamp", "commit.author.date"),
    Field("committed_at", "timestamp", "commit.committer.date"),
    Field("author_login", path="author.login"),
    Field("author_json", as_object_text, "author"),
)
REVIEW_FIELDS = (
    Field("review_id", "bigint", "id"),
    Field("reviewer_login", path="user.login"),
    Field("state"),
    Field("submitted_at", "timestamp"),
)


def issue_versions(landing: LandingReader) -> DataFrame:
    owner, name = split_once(col("scope_key"), "/")
    return explode_page_records(landing.pages("code.issues")).select(
        Field("issue_id", "bigint", "id").column(Json("record")),
        owner.alias("repository_owner"),
        name.alias("repository_name"),
        *project(Json("record"), ISSUE_FIELDS + ISSUE_DETAIL_FIELDS),
        "page_id",
        "record_no",
    )


def commits(landing: LandingReader) -> DataFrame:
    return explode_page_records(landing.pages("code.commits")).select(
        "page_id",
        col("record_no").alias("element_no"),
        col("scope_key").alias("repository"),
        *project(Json("record"), COMMIT_FIELDS),
    )


def listed_pull_requests(landing: LandingReader) -> DataFrame:
    """Return distinct pull requests with the ``scope_key`` used to request their reviews."""
    pull_number = Field("pull_number", "bigint", "number").column(Json("record"))
    return (
        explode_page_records(landing.as_batch().pages("code.pulls"))
        .select(col("scope_key").alias("repository"), pull_number)
        .dropna()
        .distinct()
        .withColumn("scope_key", concat_ws("#", "repository", "pull_number"))
    )


def fetched_reviews(landing: LandingReader) -> DataFrame:
    return explode_page_records(landing.pages("code.reviews")).select(
        "scope_key",
        "page_id",
        col("record_no").alias("element_no"),
        *project(Json("record"), REVIEW_FIELDS),
    )


ISSUES = Profile(
    "issues",
    issue_versions,
    keys=("issue_id",),
    cursor="updated_at",
    ties=("page_id", "record_no"),
    required=("issue_id", "issue_number", "updated_at"),
)
COMMITS = Profile("commits", commits, Mode.APPEND)
REVIEWS = Profile(
    "reviews",
    fetched_reviews,
    Mode.APPEND,
    once_per=("page_id", "element_no"),
    parents=listed_pull_requests,
)
REPOSITORIES = PagedTable(
    "",
    scoped=True,
    fields=(
        Field("id", "bigint"),
        Field("repository_owner", path="owner.login"),
        Field("repository_name", path="name"),
        Field("is_private", "boolean", "private"),
        Field("stargazers_count", "bigint"),
        Field("topics", text_array_converter("")),
        Field("pushed_at", "timestamp"),
    ),
    raw_table="http_exchanges",
)
PULL_REQUESTS = PagedTable(
    "",
    cursor="updated_at",
    fields=(
        Field("id", "bigint"),
        Field("number", "bigint", required=True),
        Field("title"),
        Field("state"),
        Field("draft", "boolean"),
        Field("created_at", "timestamp"),
        Field("merged_at", "timestamp"),
        Field("author_login", path="user.login"),
        Field("base_ref", path="base.ref"),
        Field("head_ref", path="head.ref"),
    ),
    scope_parts=("repository_owner", "repository_name"),
    raw_table="http_exchanges",
)
COMMENTS = replace(
    PULL_REQUESTS,
    fields=(
        Field("id", "bigint"),
        Field("created_at", "timestamp"),
        Field("author_login", path="user.login"),
        Field("issue_url"),
        Field("body"),
    ),
)


def ingest_code_issues(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest version of each issue from all repositories into one table."""
    issues = ISSUES.land(LandingReader(spark, data_dir), Warehouse(spark, target))
    return issues.drop(*ISSUES.ties, *names(ISSUE_DETAIL_FIELDS))


def ingest_code_commits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append all fetched commits, flattening the nested author and committer fields."""
    return COMMITS.land(LandingReader(spark, data_dir), Warehouse(spark, target))


def ingest_code_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the reviews of each listed pull request, enriched with its repository and number.

    Pull requests whose reviews were forbidden or not found are written to ``reviews_skipped``.
    Pages that arrive early are buffered in ``reviews_waiting`` until their pull request is listed.
    """
    landing = LandingReader(spark, data_dir)
    warehouse = Warehouse(spark, target)
    parents = warehouse.save("reviews_parents", listed_pull_requests(landing))
    skipped = find_skipped_parents(parents, landing.feeds("api_pages", "code.reviews"))
    warehouse.save("reviews_skipped", skipped)
    reviews = replace(REVIEWS, parents=lambda _: parents).land(landing, warehouse)
    return reviews.select(
        "page_id", "element_no", "repository", "pull_number", *names(REVIEW_FIELDS)
    )
