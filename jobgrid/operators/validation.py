"""Typing rules of the raw postings, for reporting and quarantining bad rows.

``posting_violations`` lists every broken rule so that bad rows can be
quarantined before cleaning; ``split_postings`` returns the rows that are
safe to type and writes the rest aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobgrid.functions import is_boolean_text, is_decimal_text

NUMBER_COLUMNS = ("max_salary", "med_salart", "min_salary", "applies", "views")
TIME_COLUMNS = ("original_listed_time", "expiry", "close_time", "listed_time")


def _rules() -> list[tuple[str, str, object]]:
    """(rule, column, broken-condition) for every typing rule of the postings."""
    def bad_number(c):
        return F.col(c).isNotNull() & ~is_decimal_text(c)

    rules = [
        ("job_id", "job_id", F.col("job_id").isNull() | ~F.col("job_id").rlike(r"\A[0-9]+\z")),
        ("company_id", "company_name", bad_number("company_name")),
    ]
    rules += [("number", c, bad_number(c)) for c in NUMBER_COLUMNS]
    rules += [("time", c, bad_number(c)) for c in TIME_COLUMNS]
    rules += [
        ("flag", "sponsored", F.col("sponsored").isNotNull() & ~is_boolean_text("sponsored")),
        ("flag", "remote_allowed", bad_number("remote_allowed")),
    ]
    lo = F.col("min_salary").try_cast("decimal(38,10)")
    hi = F.col("max_salary").try_cast("decimal(38,10)")
    rules.append(("salary_range", "min_salary", lo.isNotNull() & hi.isNotNull() & (lo > hi)))
    return rules


def posting_violations(raw_postings: DataFrame) -> DataFrame:
    """One row per raw posting row and broken rule: ``job_id, rule, column, bad_value``."""
    checks = [
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column"), F.col(col).alias("bad_value")))
        for rule, col, cond in _rules()
    ]
    found = raw_postings.select("job_id", F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("v"))
    return found.where(F.size("v") > 0).select("job_id", F.explode("v").alias("v")).select(
        "job_id", "v.rule", "v.column", "v.bad_value"
    )


def broken_typing_rules() -> Column:
    """The typing rules that a raw posting breaks, as ``rule:column``; empty if its text can be typed.

    A minimum above the maximum salary is reported by ``posting_violations``,
    but both are numbers, so it is no typing error.
    """
    found = [F.when(condition, F.lit(f"{rule}:{column}")) for rule, column, condition in _rules() if rule != "salary_range"]
    return F.filter(F.array(*found), lambda rule: rule.isNotNull())


def split_postings(raw_postings: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rule-breaking rows to ``quarantine_path``; return the clean rows.

    The quarantine keeps each bad row whole with the names of the rules
    it breaks, so it can be fixed and reloaded.
    """
    conds = _rules()
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(f"{rule}:{col}")) for rule, col, cond in conds]),
        lambda x: x.isNotNull(),
    )
    tagged = raw_postings.withColumn("_broken", broken)
    tagged.where(F.size("_broken") > 0).write.mode("append").parquet(quarantine_path)
    return tagged.where(F.size("_broken") == 0).drop("_broken")
