"""DuckDB SQL equivalents of the code hosting jobs."""

from tributary.jobs.sql import elements, instant, integer, qualify_latest, pages, text

CURRENT_ISSUES = f"""
    SELECT {integer("id")} AS issue_id, split_part(scope_key, '/', 1) AS repository_owner,
           if(scope_key LIKE '%/%', scope_key[instr(scope_key, '/') + 1:], NULL) AS repository_name,
           {integer("number")} AS issue_number, {text("title")} AS title, {text("state")} AS state,
           {instant("updated_at")} AS updated_at, {instant("closed_at")} AS closed_at,
           {text("user.login")} AS author_login,
           if(json_type(r, '$.labels') = 'ARRAY',
              list_transform(json_extract(r, '$.labels[*]'), lambda it: {text("name", "it")}),
              NULL) AS label_names,
           json_type(r, '$.pull_request') IS NOT DISTINCT FROM 'OBJECT' AS is_pull_request
    FROM {elements(pages("code.issues"), "p", "$")}
    WHERE issue_id IS NOT NULL AND issue_number IS NOT NULL AND updated_at IS NOT NULL
    {qualify_latest("issue_id", "updated_at, page_id, r_no")}"""

COMMITS = f"""
    SELECT page_id, r_no AS element_no, scope_key AS repository, {text("sha")} AS sha,
           {text("commit.message")} AS commit_message, {text("commit.author.name")} AS author_name,
           {text("commit.author.email")} AS author_email,
           {instant("commit.author.date")} AS authored_at,
           {instant("commit.committer.date")} AS committed_at,
           {text("author.login")} AS author_login,
           if(json_type(r, '$.author') = 'OBJECT', {text("author")}, NULL) AS author_json
    FROM {elements(pages("code.commits"), "p", "$")}"""

REVIEWS = f"""
    WITH parents AS (
        SELECT DISTINCT scope_key AS repository, {integer("number")} AS pull_number
        FROM {elements(pages("code.pulls"), "p", "$")})
    SELECT page_id, r_no AS element_no, repository, pull_number, {integer("id")} AS review_id,
           {text("user.login")} AS reviewer_login, {text("state")} AS state,
           {instant("submitted_at")} AS submitted_at
    FROM {elements(pages("code.reviews"), "p", "$")}
    JOIN parents ON scope_key = repository || '#' || pull_number"""
