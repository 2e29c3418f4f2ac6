"""Silver layer: each bronze table cleaned and typed by one projection.

Every function keeps its input's row count, so repeats and reposts pass
through; deduplication is a reporting decision made further down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobgrid.functions import (
    clean_title,
    epoch_to_timestamp,
    null_placeholder,
    numeric_flag,
    to_boolean,
    to_integer,
)

POSTING_TIMES = ("original_listed_time", "expiry", "close_time", "listed_time")

# Column order of the cleaned postings; application_type is not carried.
SILVER_POSTING_COLUMNS = (
    "job_id",
    "company_id",
    "title",
    "description",
    "max_salary",
    "med_salart",
    "min_salary",
    "pay_period",
    "formatted_work_type",
    "location",
    "applies",
    "original_listed_time",
    "remote_allowed",
    "views",
    "job_posting_url",
    "application_url",
    "expiry",
    "close_time",
    "formated_experience_level",
    "skills_desc",
    "listed_time",
    "posting_domain",
    "sponsored",
    "work_type",
    "currency",
    "compensation_type",
)


def _posting_column(name: str):
    if name == "company_id":
        return to_integer("company_name").alias(name)
    if name == "title":
        return clean_title("title").alias(name)
    if name in POSTING_TIMES:
        return epoch_to_timestamp(name).alias(name)
    if name == "remote_allowed":
        return numeric_flag(name).alias(name)
    if name == "sponsored":
        return to_boolean(name).alias(name)
    if name == "formated_experience_level":
        return F.upper("formatted_experience_level").alias(name)
    return F.col(name)


def silver_job_postings(
    bronze: DataFrame, columns: tuple[str, ...] = SILVER_POSTING_COLUMNS, keep_raw: tuple[str, ...] = ()
) -> DataFrame:
    """Clean bronze postings.

    ``company_name`` (which holds the company ID) becomes a bigint
    ``company_id``; the title loses bracketed spans and is upper-cased but
    not trimmed; epoch-millisecond texts become UTC ``timestamp_ntz``;
    ``remote_allowed`` is true when its number equals 1 and ``sponsored``
    is a boolean spelling; experience level is upper-cased.  Pass
    ``columns`` to build only the columns a job needs, so the Parquet scan
    reads no others.  ``keep_raw`` carries bronze columns along unchanged
    as ``raw_<name>``.
    """
    raw = [F.col(c).alias(f"raw_{c}") for c in keep_raw]
    return bronze.select([_posting_column(c) for c in columns] + raw)


def silver_companies(bronze: DataFrame) -> DataFrame:
    """Upper-case names; the exact placeholder "0" in state, city and ZIP becomes NULL."""
    return bronze.select(
        "company_id",
        F.upper("name").alias("name"),
        "description",
        "company_size",
        null_placeholder("state").alias("state"),
        "country",
        null_placeholder("city").alias("city"),
        null_placeholder("zip_code").alias("zip_code"),
        "address",
        "url",
    )


def silver_benefits(bronze: DataFrame) -> DataFrame:
    """The ``inferred`` flag as a boolean."""
    return bronze.select("job_id", to_boolean("inferred").alias("inferred"), "type")


def silver_company_industries(bronze: DataFrame) -> DataFrame:
    """Industry labels upper-cased, spaces kept."""
    return bronze.select("company_id", F.upper("industry").alias("industry"))


def silver_company_specialities(bronze: DataFrame) -> DataFrame:
    """Speciality labels upper-cased, spaces and commas kept."""
    return bronze.select("company_id", F.upper("speciality").alias("speciality"))


def silver_employee_counts(bronze: DataFrame, time_unit: str = "MILLISECOND") -> DataFrame:
    """Snapshot time as UTC ``timestamp_ntz``.

    ``time_unit`` names the epoch unit of ``time_recorded``.  The default,
    milliseconds, is how the layered pipeline has always read it; sources
    that record seconds then land in January 1970, so analyses of
    headcounts pass ``"SECOND"``.
    """
    return bronze.select(
        "company_id",
        "employee_count",
        "follower_count",
        epoch_to_timestamp("time_recorded", time_unit).alias("time_recorded"),
    )


def silver_job_industries(bronze: DataFrame) -> DataFrame:
    """Posting industry codes, unchanged."""
    return bronze.select("job_id", "industry_id")


def silver_skills(bronze: DataFrame) -> DataFrame:
    """Posting skills, unchanged (stored under the name ``skills``)."""
    return bronze.select("job_id", "skill_abr")


SILVER_JOBS = {
    "job_postings": silver_job_postings,
    "companies": silver_companies,
    "benefits": silver_benefits,
    "company_industries": silver_company_industries,
    "company_specialities": silver_company_specialities,
    "employee_counts": silver_employee_counts,
    "job_industries": silver_job_industries,
    "job_skills": silver_skills,
}
