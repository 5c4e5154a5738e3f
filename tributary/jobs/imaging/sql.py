"""DuckDB SQL equivalents of the imaging jobs."""

from tributary.jobs.sql import as_integer, elements, qualify_latest, pages


def _values(tag: str) -> str:
    case_variants = [
        f"""json_extract(r, '$."{key}".Value')""" for key in (tag, tag.lower())
    ]
    return f"coalesce({', '.join(case_variants)})"


def first_tag_value(tag: str, subpath: str = "") -> str:
    return f"nullif(json_extract_string({_values(tag)}, '$[0]{subpath}'), '')"


def feed_records(feed: str) -> str:
    return elements(pages(f"imaging.{feed}"), "p", "$")


CURRENT_STUDIES = f"""
    SELECT {first_tag_value("0020000D")} AS study_uid, {first_tag_value("00080020")} AS study_date,
           {first_tag_value("00100020")} AS patient_id,
           if(json_type({_values("00100010")}, '$[0]') = 'VARCHAR', {first_tag_value("00100010")},
              coalesce({first_tag_value("00100010", ".Alphabetic")},
                       {first_tag_value("00100010", ".Ideographic")},
                       {first_tag_value("00100010", ".Phonetic")})) AS patient_name,
           nullif({_values("00080061")}::VARCHAR[], []) AS modalities,
           {as_integer(first_tag_value("00201208"))} AS instance_count
    FROM {feed_records("studies")} WHERE study_uid IS NOT NULL AND study_date IS NOT NULL
    {qualify_latest("study_uid", "study_date, page_id, r_no")}"""

CURRENT_INSTANCES = f"""
    WITH studies AS ({CURRENT_STUDIES}),
    sightings AS (
        SELECT {first_tag_value("00080018")} AS instance_uid,
               coalesce({first_tag_value("0020000D")}, split_part(scope_key, '/', 1)) AS study_uid,
               coalesce({first_tag_value("0020000E")},
                        if(scope_key LIKE '%/%', scope_key[instr(scope_key, '/') + 1:], NULL)
               ) AS series_uid,
               {first_tag_value("00080020")} AS own_date,
               {as_integer(first_tag_value("00200013"))} AS instance_number,
               page_id, r_no
        FROM {feed_records("instances")}),
    dated AS (
        SELECT sightings.*, coalesce(own_date, studies.study_date) AS study_date
        FROM sightings LEFT JOIN studies USING (study_uid)),
    described AS (
        SELECT {first_tag_value("00080018")} AS described_uid,
               try_cast({first_tag_value("00180050")} AS DOUBLE) AS slice_thickness
        FROM {feed_records("metadata")} {qualify_latest("described_uid", "page_id, r_no")})
    SELECT instance_uid, study_uid, series_uid, study_date, instance_number,
           described_uid IS NOT NULL AS has_metadata, slice_thickness
    FROM dated LEFT JOIN described ON described_uid = instance_uid
    WHERE instance_uid IS NOT NULL AND study_date IS NOT NULL
    {qualify_latest("instance_uid", "study_date, page_id, r_no")}"""
