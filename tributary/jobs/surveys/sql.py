"""DuckDB SQL equivalents of the form response jobs."""

from tributary.jobs.sql import elements, instant, qualify_latest, pages, text

_FORM_PAGES = elements("responses", "r", "$.pages", "form_page")
_QUESTIONS = elements(_FORM_PAGES, "form_page", "$.questions", "question")

_ANSWERS = f"""
    WITH responses AS (
        SELECT {text("id")} AS response_id, scope_key AS survey_id, r,
               {instant("date_modified")} AS modified_at,
               {text("response_status")} AS response_status
        FROM {elements(pages("forms.responses"), "p", "$.data")}
        WHERE response_id IS NOT NULL AND modified_at IS NOT NULL
        {qualify_latest("response_id", "modified_at, page_id, r_no")}),
    answers AS (
        SELECT response_id,
               row_number() OVER (
                   PARTITION BY response_id ORDER BY form_page_no, question_no, a_no) - 1 AS place,
               {text("id", "form_page")} AS form_page_id, {text("id", "question")} AS question_id,
               {text("choice_id", "a")} AS choice_id, {text("row_id", "a")} AS row_id,
               {text("text", "a")} AS answer_text
        FROM {elements(_QUESTIONS, "question", "$.answers", "a")}
        WHERE a::VARCHAR NOT IN ('null', '{{}}'))
    SELECT response_id, coalesce(place, 0)::INT AS answer_no, survey_id, modified_at,
           response_status, form_page_id, question_id, choice_id, row_id, answer_text,
           place IS NOT NULL AS is_answer
    FROM responses LEFT JOIN answers USING (response_id)"""

CURRENT_ANSWERS = f"SELECT * EXCLUDE is_answer FROM ({_ANSWERS})"

ANSWER_ROLLUP = rf"""
    SELECT survey_id, question_id, choice_id, count(*) AS answer_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY survey_id, question_id) AS percentage,
           min(n) AS minimum, max(n) AS maximum, avg(n) AS mean, median(n) AS median
    FROM (SELECT *, try_cast(regexp_extract(
                        trim(answer_text), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE) AS n
          FROM ({_ANSWERS}) WHERE is_answer)
    GROUP BY survey_id, question_id, choice_id"""
