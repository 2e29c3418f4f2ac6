"""The eight job-market sources: file format, column order and bronze types.

CSV sources bind fields by position in the order listed; JSON sources
read the listed top-level keys of each array element and ignore others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import LongType, StringType, StructField, StructType, VariantType


@dataclass(frozen=True)
class SourceSpec:
    """How one source file set is read and what its bronze table holds."""

    name: str
    fmt: str
    columns: tuple[str, ...]
    integer_columns: tuple[str, ...] = ()
    silver_name: str | None = None

    @property
    def file_glob(self) -> str:
        """File-name pattern selecting this source's files inside its folder."""
        return f"*.{self.fmt}"

    @property
    def silver_table(self) -> str:
        return self.silver_name or self.name

    def text_schema(self) -> StructType:
        """Every column as text: how CSV fields arrive before typing."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    def variant_schema(self) -> StructType:
        """Every key as a variant: one row per JSON array element."""
        return StructType([StructField(c, VariantType(), True) for c in self.columns])

    def bronze_schema(self) -> StructType:
        return StructType(
            [
                StructField(c, LongType() if c in self.integer_columns else StringType(), True)
                for c in self.columns
            ]
        )


JOB_POSTINGS = SourceSpec(
    name="job_postings",
    fmt="csv",
    columns=(
        "job_id",
        "company_name",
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
        "application_type",
        "expiry",
        "close_time",
        "formatted_experience_level",
        "skills_desc",
        "listed_time",
        "posting_domain",
        "sponsored",
        "work_type",
        "currency",
        "compensation_type",
    ),
    integer_columns=("max_salary", "med_salart", "min_salary", "applies", "views"),
)

COMPANIES = SourceSpec(
    name="companies",
    fmt="json",
    columns=(
        "company_id",
        "name",
        "description",
        "company_size",
        "state",
        "country",
        "city",
        "zip_code",
        "address",
        "url",
    ),
    integer_columns=("company_size",),
)

COMPANY_INDUSTRIES = SourceSpec(
    name="company_industries", fmt="json", columns=("company_id", "industry")
)

COMPANY_SPECIALITIES = SourceSpec(
    name="company_specialities", fmt="json", columns=("company_id", "speciality")
)

EMPLOYEE_COUNTS = SourceSpec(
    name="employee_counts",
    fmt="csv",
    columns=("company_id", "employee_count", "follower_count", "time_recorded"),
    integer_columns=("employee_count", "follower_count"),
)

BENEFITS = SourceSpec(name="benefits", fmt="csv", columns=("job_id", "inferred", "type"))

JOB_INDUSTRIES = SourceSpec(
    name="job_industries", fmt="json", columns=("job_id", "industry_id")
)

JOB_SKILLS = SourceSpec(
    name="job_skills", fmt="csv", columns=("job_id", "skill_abr"), silver_name="skills"
)

# Load order of the bronze layer.
SOURCES: tuple[SourceSpec, ...] = (
    BENEFITS,
    COMPANIES,
    COMPANY_INDUSTRIES,
    COMPANY_SPECIALITIES,
    EMPLOYEE_COUNTS,
    JOB_INDUSTRIES,
    JOB_POSTINGS,
    JOB_SKILLS,
)

BY_NAME: dict[str, SourceSpec] = {s.name: s for s in SOURCES}
