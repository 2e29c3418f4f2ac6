"""DuckDB statements that state independently what many jobs return.

Each statement runs over the raw tables registered as views under their
own names (``job_postings``, ``companies`` ...), repeats the typing and
cleaning rules in DuckDB's dialect, and computes one job's result.  The
test suite runs both engines on the same tables and compares the rows.
"""

from __future__ import annotations


def _num(col: str) -> str:
    """Decimal text rounded half away from zero to BIGINT."""
    return f"CAST(round(CAST({col} AS DOUBLE)) AS BIGINT)"


def _ts(col: str, unit: str = "ms") -> str:
    """Epoch text as a zone-free timestamp."""
    if unit == "s":
        return f"make_timestamp(CAST(round(CAST({col} AS DOUBLE)) AS BIGINT) * 1000000)"
    return f"epoch_ms({_num(col)})"


TITLE = r"upper(regexp_replace(title, '\([^)]*\)|\[[^\]]*\]|\{[^}]*\}', '', 'g'))"

# Cleaned postings, cleaned company industries, typed companies and snapshots.
POSTINGS_CTE = f"""
p AS (
  SELECT
    job_id,
    {_num('company_name')} AS company_id,
    {TITLE} AS title,
    description,
    {_num('max_salary')} AS max_salary,
    {_num('med_salart')} AS med_salart,
    {_num('min_salary')} AS min_salary,
    pay_period,
    formatted_work_type,
    location,
    {_num('applies')} AS applies,
    {_ts('original_listed_time')} AS original_listed_time,
    CAST(remote_allowed AS DOUBLE) = 1 AS remote_allowed,
    {_num('views')} AS views,
    job_posting_url,
    application_url,
    {_ts('expiry')} AS expiry,
    {_ts('close_time')} AS close_time,
    upper(formatted_experience_level) AS formated_experience_level,
    skills_desc,
    {_ts('listed_time')} AS listed_time,
    posting_domain,
    CAST(sponsored AS BOOLEAN) AS sponsored,
    work_type,
    currency,
    compensation_type
  FROM job_postings
)"""

CI_CTE = """
ci AS (SELECT CAST(company_id AS BIGINT) AS company_id, upper(industry) AS industry FROM company_industries)"""

COMPANIES_CTE = """
c AS (SELECT CAST(company_id AS BIGINT) AS company_id, CAST(round(company_size) AS BIGINT) AS company_size,
             upper(name) AS name FROM companies)"""

SNAPSHOTS_CTE = f"""
s AS (
  SELECT {_num('company_id')} AS company_id, {_ts('time_recorded', 's')} AS time_recorded,
         {_num('employee_count')} AS employee_count, {_num('follower_count')} AS follower_count
  FROM employee_counts
)"""

ANALYSIS_CTE = """
analysis AS (
  SELECT p.title, ci.industry, count(p.job_id) AS total_postings, max(p.max_salary) AS peak_salary,
         avg(p.max_salary) AS avg_max_salary
  FROM p LEFT JOIN ci ON p.company_id = ci.company_id
  GROUP BY p.title, ci.industry
)"""

BY_INDUSTRY_CTE = """
by_industry AS (
  SELECT ci.industry, count(p.job_id) AS total_offers
  FROM p JOIN ci ON p.company_id = ci.company_id GROUP BY ci.industry
)"""

BY_WORK_TYPE_CTE = """
by_work_type AS (
  SELECT formatted_work_type, count(job_id) AS job_count FROM p
  WHERE formatted_work_type IS NOT NULL GROUP BY formatted_work_type
)"""

# Currency and pay periods counted as yearly equivalents.
ANNUAL_CTE = """
a AS (
  SELECT *, max_salary * CASE pay_period WHEN 'YEARLY' THEN 1 WHEN 'MONTHLY' THEN 12 WHEN 'BIWEEKLY' THEN 26
                                         WHEN 'WEEKLY' THEN 52 WHEN 'HOURLY' THEN 2080 END AS annual_max
  FROM p
  WHERE max_salary IS NOT NULL AND currency = 'USD'
    AND pay_period IN ('YEARLY', 'MONTHLY', 'BIWEEKLY', 'WEEKLY', 'HOURLY')
)"""

CURRENT_CTE = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY listed_time DESC NULLS LAST,
                                 views DESC NULLS LAST, applies DESC NULLS LAST, expiry DESC NULLS LAST,
                                 close_time DESC NULLS LAST, company_id ASC NULLS LAST, title ASC NULLS LAST,
                                 max_salary DESC NULLS LAST, formatted_work_type ASC NULLS LAST) AS rn
    FROM p WHERE job_id IS NOT NULL) WHERE rn = 1
)"""

HOSPITALS = "'HOSPITALS AND HEALTH CARE'"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


SILVER_JOB_POSTINGS = _with(POSTINGS_CTE) + "SELECT * FROM p"

SILVER_COMPANIES = """
SELECT CAST(company_id AS VARCHAR) AS company_id, upper(name) AS name, description,
       CAST(round(company_size) AS BIGINT) AS company_size, nullif(state, '0') AS state, country,
       nullif(city, '0') AS city, nullif(zip_code, '0') AS zip_code, address, url
FROM companies"""

SILVER_BENEFITS = "SELECT job_id, CAST(inferred AS BOOLEAN) AS inferred, type FROM benefits"

SILVER_COMPANY_INDUSTRIES = "SELECT CAST(company_id AS VARCHAR) AS company_id, upper(industry) AS industry FROM company_industries"

SILVER_COMPANY_SPECIALITIES = (
    "SELECT CAST(company_id AS VARCHAR) AS company_id, upper(speciality) AS speciality FROM company_specialities"
)

SILVER_EMPLOYEE_COUNTS = f"""
SELECT company_id, {_num('employee_count')} AS employee_count, {_num('follower_count')} AS follower_count,
       {_ts('time_recorded')} AS time_recorded
FROM employee_counts"""

SILVER_JOB_INDUSTRIES = (
    "SELECT CAST(job_id AS VARCHAR) AS job_id, CAST(industry_id AS VARCHAR) AS industry_id FROM job_industries"
)

SILVER_SKILLS = "SELECT job_id, skill_abr FROM job_skills"

FACT_JOB_ANALYSIS_BY_INDUSTRY = _with(POSTINGS_CTE, CI_CTE, ANALYSIS_CTE) + "SELECT * FROM analysis"

FACT_POSTINGS_BY_COMPANY_SIZE = _with(POSTINGS_CTE, COMPANIES_CTE) + """
SELECT c.company_size, count(p.job_id) AS job_count
FROM p JOIN c ON p.company_id = c.company_id
WHERE c.company_size IS NOT NULL GROUP BY c.company_size ORDER BY c.company_size"""

FACT_POSTINGS_BY_INDUSTRY = _with(POSTINGS_CTE, CI_CTE, BY_INDUSTRY_CTE) + (
    "SELECT * FROM by_industry ORDER BY total_offers DESC, industry ASC NULLS LAST"
)

FACT_POSTINGS_BY_WORK_TYPE = _with(POSTINGS_CTE, BY_WORK_TYPE_CTE) + (
    "SELECT * FROM by_work_type ORDER BY job_count DESC, formatted_work_type"
)

REPORT_COMPANY_SIZES = FACT_POSTINGS_BY_COMPANY_SIZE

REPORT_TOP_INDUSTRIES = _with(POSTINGS_CTE, CI_CTE, BY_INDUSTRY_CTE) + (
    "SELECT * FROM by_industry ORDER BY total_offers DESC, industry ASC NULLS LAST LIMIT 20"
)

REPORT_WORK_TYPES = FACT_POSTINGS_BY_WORK_TYPE

REPORT_INDUSTRY_LIST = _with(POSTINGS_CTE, CI_CTE, ANALYSIS_CTE) + (
    "SELECT DISTINCT industry FROM analysis WHERE industry IS NOT NULL ORDER BY industry"
)

REPORT_INDUSTRY_DETAIL = _with(POSTINGS_CTE, CI_CTE, ANALYSIS_CTE) + f"""
SELECT title, total_postings, peak_salary, avg_max_salary FROM analysis WHERE industry = {HOSPITALS}"""

REPORT_TOP_TITLES = _with(POSTINGS_CTE, CI_CTE, ANALYSIS_CTE) + f"""
SELECT title, total_postings, peak_salary, avg_max_salary FROM analysis WHERE industry = {HOSPITALS}
ORDER BY total_postings DESC, title ASC NULLS LAST LIMIT 10"""

REPORT_TOP_SALARIES = _with(POSTINGS_CTE, CI_CTE, ANALYSIS_CTE) + f"""
SELECT title, total_postings, peak_salary, avg_max_salary FROM analysis
WHERE industry = {HOSPITALS} AND peak_salary IS NOT NULL
ORDER BY peak_salary DESC, title ASC NULLS LAST LIMIT 10"""

REPORT_TOP_TITLES_ALL = _with(POSTINGS_CTE, CI_CTE, ANALYSIS_CTE) + """
SELECT industry, CAST(rank AS INTEGER) AS rank, title, total_postings, peak_salary, avg_max_salary FROM (
  SELECT *, row_number() OVER (PARTITION BY industry ORDER BY total_postings DESC, title ASC NULLS LAST) AS rank
  FROM analysis WHERE industry IS NOT NULL) WHERE rank <= 10"""

REPORT_TOP_SALARIES_ALL = _with(POSTINGS_CTE, CI_CTE, ANALYSIS_CTE) + """
SELECT industry, CAST(rank AS INTEGER) AS rank, title, total_postings, peak_salary, avg_max_salary FROM (
  SELECT *, row_number() OVER (PARTITION BY industry ORDER BY peak_salary DESC, title ASC NULLS LAST) AS rank
  FROM analysis WHERE industry IS NOT NULL AND peak_salary IS NOT NULL) WHERE rank <= 10"""

REPORT_WORK_TYPE_SHARE = _with(POSTINGS_CTE, BY_WORK_TYPE_CTE) + """
SELECT formatted_work_type, job_count, job_count / sum(job_count) OVER () AS share FROM by_work_type"""

TOP_COMPANIES_BY_POSTINGS = _with(POSTINGS_CTE, COMPANIES_CTE) + """
SELECT t.company_id, n.name, t.job_count FROM (
  SELECT company_id, count(*) AS job_count FROM p WHERE company_id IS NOT NULL AND job_id IS NOT NULL
  GROUP BY company_id ORDER BY job_count DESC, company_id LIMIT 20) t
LEFT JOIN (SELECT company_id, max(name) AS name FROM c GROUP BY company_id) n ON t.company_id = n.company_id
ORDER BY t.job_count DESC, t.company_id"""

POSTINGS_PER_MONTH = _with(POSTINGS_CTE) + """
SELECT CAST(date_trunc('month', listed_time) AS DATE) AS month, count(job_id) AS postings,
       count(DISTINCT job_id) AS distinct_jobs
FROM p GROUP BY 1 ORDER BY 1"""

DAILY_POSTINGS_ROLLING_7D = _with(POSTINGS_CTE) + """,
d AS (SELECT CAST(listed_time AS DATE) AS day, count(job_id) AS postings FROM p WHERE listed_time IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT r.day, CAST(coalesce(d.postings, 0) AS BIGINT) AS postings,
       CAST((SELECT coalesce(sum(x.postings), 0) FROM d x WHERE x.day BETWEEN r.day - 6 AND r.day) AS BIGINT) AS rolling_7d
FROM r LEFT JOIN d ON r.day = d.day ORDER BY r.day"""

SALARY_STATS_BY_PAY_PERIOD = _with(POSTINGS_CTE) + """
SELECT pay_period, currency, count(job_id) AS postings, count(max_salary) AS with_max, min(min_salary) AS lowest_min,
       max(max_salary) AS highest_max, avg(max_salary) AS avg_max, avg(med_salart) AS avg_med
FROM p GROUP BY pay_period, currency"""

ANNUALIZED_SALARY_BY_TITLE = _with(POSTINGS_CTE, ANNUAL_CTE) + """
SELECT title, count(*) AS postings, avg(annual_max) AS avg_annual_max, max(annual_max) AS peak_annual_max
FROM a GROUP BY title"""

SALARY_MEDIAN_BY_INDUSTRY = _with(POSTINGS_CTE, CI_CTE) + """
SELECT ci.industry, count(p.max_salary) AS n, median(p.max_salary) AS median_max_salary
FROM p LEFT JOIN ci ON p.company_id = ci.company_id GROUP BY ci.industry"""

SKILL_DEMAND_BY_INDUSTRY = _with(POSTINGS_CTE) + """,
js AS (SELECT DISTINCT job_id, upper(trim(skill_abr)) AS skill FROM job_skills),
ji AS (SELECT DISTINCT p.job_id, upper(trim(x.industry)) AS industry
       FROM p JOIN company_industries x ON p.company_id = CAST(x.company_id AS BIGINT)
       WHERE p.job_id IS NOT NULL AND x.industry IS NOT NULL)
SELECT ji.industry, js.skill, count(*) AS jobs FROM js JOIN ji ON js.job_id = ji.job_id
GROUP BY ji.industry, js.skill"""

TOP_SKILLS_PER_INDUSTRY = _with(POSTINGS_CTE) + """,
js AS (SELECT DISTINCT job_id, upper(trim(skill_abr)) AS skill FROM job_skills),
ji AS (SELECT DISTINCT p.job_id, upper(trim(x.industry)) AS industry
       FROM p JOIN company_industries x ON p.company_id = CAST(x.company_id AS BIGINT)
       WHERE p.job_id IS NOT NULL AND x.industry IS NOT NULL),
d AS (SELECT ji.industry, js.skill, count(*) AS jobs FROM js JOIN ji ON js.job_id = ji.job_id GROUP BY 1, 2)
SELECT industry, CAST(rank AS INTEGER) AS rank, skill, jobs FROM (
  SELECT *, row_number() OVER (PARTITION BY industry ORDER BY jobs DESC, skill) AS rank FROM d) WHERE rank <= 5"""

SKILL_PAIR_COOCCURRENCE = """
WITH js AS (SELECT DISTINCT job_id, upper(trim(skill_abr)) AS skill FROM job_skills)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS jobs,
       count(*) / (SELECT count(DISTINCT job_id) FROM job_skills) AS support
FROM js a JOIN js b ON a.job_id = b.job_id AND a.skill < b.skill GROUP BY 1, 2"""

BENEFIT_SHARE_BY_COMPANY_SIZE = _with(POSTINGS_CTE, COMPANIES_CTE) + """,
jsz AS (SELECT DISTINCT p.job_id, c.company_size FROM p JOIN c ON p.company_id = c.company_id
        WHERE p.job_id IS NOT NULL AND c.company_size IS NOT NULL),
tot AS (SELECT company_size, count(*) AS jobs_total FROM jsz GROUP BY 1),
jb AS (SELECT DISTINCT job_id, type FROM benefits WHERE type IS NOT NULL)
SELECT jsz.company_size, jb.type, count(*) AS jobs_with_benefit, tot.jobs_total,
       count(*) / tot.jobs_total AS share
FROM jsz JOIN jb ON jsz.job_id = jb.job_id JOIN tot ON jsz.company_size = tot.company_size
GROUP BY jsz.company_size, jb.type, tot.jobs_total"""

BENEFITS_PER_POSTING = """
WITH j AS (SELECT DISTINCT job_id FROM job_postings WHERE job_id IS NOT NULL),
b AS (SELECT job_id, count(DISTINCT type) AS n,
             bool_or(coalesce(TRY_CAST(inferred AS BOOLEAN) = false, false)) AS explicit
      FROM benefits GROUP BY job_id)
SELECT CAST(coalesce(b.n, 0) AS BIGINT) AS n_benefits, count(*) AS jobs,
       count(*) FILTER (WHERE coalesce(b.explicit, false)) AS explicit_jobs
FROM j LEFT JOIN b ON j.job_id = b.job_id GROUP BY 1 ORDER BY 1"""

POSTINGS_BY_JOB_INDUSTRY_ID = """
WITH k AS (SELECT DISTINCT CAST(round(CAST(job_id AS DOUBLE)) AS BIGINT) AS job_num FROM job_postings WHERE job_id IS NOT NULL)
SELECT CAST(industry_id AS BIGINT) AS industry_id, count(DISTINCT job_id) AS jobs,
       count(DISTINCT job_id) / (SELECT count(DISTINCT job_id) FROM job_postings) AS share
FROM job_industries WHERE CAST(job_id AS BIGINT) IN (SELECT job_num FROM k) GROUP BY 1"""

TOP_SPECIALITIES_PER_INDUSTRY = """
WITH i AS (SELECT DISTINCT CAST(company_id AS BIGINT) AS company_id, upper(trim(industry)) AS industry
           FROM company_industries WHERE industry IS NOT NULL),
s AS (SELECT DISTINCT CAST(company_id AS BIGINT) AS company_id, upper(trim(speciality)) AS speciality
      FROM company_specialities WHERE speciality IS NOT NULL),
n AS (SELECT i.industry, s.speciality, count(*) AS companies FROM i JOIN s ON i.company_id = s.company_id GROUP BY 1, 2)
SELECT industry, CAST(rank AS INTEGER) AS rank, speciality, companies FROM (
  SELECT *, row_number() OVER (PARTITION BY industry ORDER BY companies DESC, speciality) AS rank FROM n)
WHERE rank <= 10"""

REMOTE_SHARE_BY_INDUSTRY = _with(POSTINGS_CTE, CI_CTE) + """
SELECT ci.industry, count(p.job_id) AS postings,
       count(p.job_id) FILTER (WHERE p.remote_allowed) AS remote,
       CASE WHEN count(p.job_id) = 0 THEN NULL
            ELSE count(p.job_id) FILTER (WHERE p.remote_allowed) / count(p.job_id) END AS share
FROM p JOIN ci ON p.company_id = ci.company_id GROUP BY ci.industry"""

EXPERIENCE_LEVEL_BY_INDUSTRY_PIVOT = _with(POSTINGS_CTE, CI_CTE) + """
SELECT ci.industry,
  count(p.job_id) FILTER (WHERE formated_experience_level = 'ENTRY LEVEL') AS entry,
  count(p.job_id) FILTER (WHERE formated_experience_level = 'ASSOCIATE') AS associate,
  count(p.job_id) FILTER (WHERE formated_experience_level = 'MID-SENIOR LEVEL') AS mid_senior,
  count(p.job_id) FILTER (WHERE formated_experience_level = 'DIRECTOR') AS director,
  count(p.job_id) FILTER (WHERE formated_experience_level = 'EXECUTIVE') AS executive,
  count(p.job_id) FILTER (WHERE formated_experience_level = 'INTERNSHIP') AS internship,
  count(p.job_id) FILTER (WHERE formated_experience_level IS NULL OR formated_experience_level NOT IN
    ('ENTRY LEVEL', 'ASSOCIATE', 'MID-SENIOR LEVEL', 'DIRECTOR', 'EXECUTIVE', 'INTERNSHIP')) AS other
FROM p JOIN ci ON p.company_id = ci.company_id GROUP BY ci.industry"""

WORK_TYPE_BY_COMPANY_SIZE_PIVOT = _with(POSTINGS_CTE, COMPANIES_CTE) + """
SELECT c.company_size,
  count(p.job_id) FILTER (WHERE work_type = 'FULL_TIME') AS full_time,
  count(p.job_id) FILTER (WHERE work_type = 'CONTRACT') AS contract,
  count(p.job_id) FILTER (WHERE work_type = 'PART_TIME') AS part_time,
  count(p.job_id) FILTER (WHERE work_type = 'TEMPORARY') AS temporary,
  count(p.job_id) FILTER (WHERE work_type = 'INTERNSHIP') AS internship,
  count(p.job_id) FILTER (WHERE work_type IS NULL OR work_type NOT IN
    ('FULL_TIME', 'CONTRACT', 'PART_TIME', 'TEMPORARY', 'INTERNSHIP')) AS other
FROM p JOIN c ON p.company_id = c.company_id WHERE c.company_size IS NOT NULL
GROUP BY c.company_size ORDER BY c.company_size"""

INDUSTRY_SIZE_ROLLUP = _with(POSTINGS_CTE, CI_CTE, COMPANIES_CTE) + """
SELECT CAST(CASE grouping(ci.industry, c.company_size) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       ci.industry, c.company_size, count(p.job_id) AS postings
FROM p JOIN ci ON p.company_id = ci.company_id JOIN c ON p.company_id = c.company_id
WHERE c.company_size IS NOT NULL
GROUP BY ROLLUP (ci.industry, c.company_size)"""

LATEST_EMPLOYEE_COUNT = _with(SNAPSHOTS_CTE) + """
SELECT company_id, time_recorded, employee_count, follower_count FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC, employee_count DESC,
                               follower_count DESC NULLS LAST) AS rn
  FROM s WHERE employee_count IS NOT NULL) WHERE rn = 1"""

EMPLOYEE_GROWTH_BY_COMPANY = _with(SNAPSHOTS_CTE) + """,
g AS (SELECT company_id, min(time_recorded) AS first_time, max(time_recorded) AS last_time,
             count(DISTINCT time_recorded) AS times FROM s WHERE employee_count IS NOT NULL GROUP BY 1),
f AS (SELECT s.company_id, min(s.employee_count) AS first_count FROM s JOIN g
      ON s.company_id = g.company_id AND s.time_recorded = g.first_time WHERE s.employee_count IS NOT NULL GROUP BY 1),
l AS (SELECT s.company_id, max(s.employee_count) AS last_count FROM s JOIN g
      ON s.company_id = g.company_id AND s.time_recorded = g.last_time WHERE s.employee_count IS NOT NULL GROUP BY 1)
SELECT g.company_id, g.first_time, g.last_time, f.first_count, l.last_count,
       CASE WHEN f.first_count = 0 THEN NULL ELSE l.last_count / f.first_count - 1 END AS growth
FROM g JOIN f ON g.company_id = f.company_id JOIN l ON g.company_id = l.company_id WHERE g.times >= 2"""

FOLLOWER_MONTHLY_CHANGE = _with(SNAPSHOTS_CTE) + """,
m AS (SELECT company_id, CAST(date_trunc('month', time_recorded) AS DATE) AS month,
             arg_max(follower_count, (time_recorded, follower_count)) AS follower_count
      FROM s WHERE follower_count IS NOT NULL GROUP BY 1, 2)
SELECT company_id, month, follower_count,
       follower_count - lag(follower_count) OVER (PARTITION BY company_id ORDER BY month) AS change
FROM m"""

POSTINGS_WITH_HEADCOUNT_ASOF = _with(POSTINGS_CTE, SNAPSHOTS_CTE) + """,
q AS (SELECT row_number() OVER () AS rid, job_id, company_id, listed_time FROM p
      WHERE company_id IS NOT NULL AND listed_time IS NOT NULL),
m AS (SELECT q.rid, arg_max(s.time_recorded, (s.time_recorded, s.employee_count)) AS snapshot_time,
             arg_max(s.employee_count, (s.time_recorded, s.employee_count)) AS employee_count
      FROM q JOIN s ON q.company_id = s.company_id AND s.time_recorded <= q.listed_time
      WHERE s.employee_count IS NOT NULL GROUP BY q.rid)
SELECT q.job_id, q.company_id, q.listed_time, m.snapshot_time, m.employee_count
FROM q LEFT JOIN m ON q.rid = m.rid"""

COMPANIES_WITH_MULTIPLE_INDUSTRIES = """
SELECT CAST(company_id AS BIGINT) AS company_id, count(DISTINCT upper(trim(industry))) AS n_industries,
       list_sort(list(DISTINCT upper(trim(industry))) FILTER (WHERE industry IS NOT NULL)) AS industries,
       count(*) AS raw_rows
FROM company_industries GROUP BY 1 HAVING count(DISTINCT upper(trim(industry))) >= 2"""

INDUSTRY_LABEL_VARIANTS = """
SELECT upper(trim(industry)) AS normalized, list_sort(list(DISTINCT industry)) AS variants, count(*) AS rows
FROM company_industries WHERE industry IS NOT NULL GROUP BY 1 HAVING count(DISTINCT industry) >= 2"""

COMPANY_COUNT_BY_COUNTRY = """
SELECT country, nullif(state, '0') AS state, count(DISTINCT company_id) AS companies FROM companies GROUP BY 1, 2"""

ORPHAN_POSTINGS = _with(POSTINGS_CTE) + """
SELECT company_id, count(job_id) AS postings, count(DISTINCT job_id) AS distinct_jobs FROM p
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT CAST(company_id AS BIGINT) FROM companies)
GROUP BY company_id"""

DUPLICATE_POSTINGS_REPORT = """
SELECT job_id, count(*) AS rows, count(DISTINCT job_postings) AS distinct_rows,
       count(DISTINCT listed_time) AS distinct_listed_times, count(DISTINCT job_postings) > 1 AS reposted
FROM job_postings WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1"""

TITLE_NORMALIZATION_MAP = f"""
SELECT title AS raw_title, {TITLE} AS cleaned, count(*) AS rows FROM job_postings GROUP BY title"""

KEYWORD_SEARCH_POSTINGS = """
SELECT job_id, k.keyword, count(*) AS matching_rows
FROM job_postings JOIN (VALUES ('nurse'), ('engineer'), ('remote')) k(keyword)
  ON strpos(lower(title), k.keyword) > 0
WHERE job_id IS NOT NULL GROUP BY job_id, k.keyword"""

POSTINGS_BY_STATE = """
SELECT CASE WHEN strpos(location, ',') > 0
             AND regexp_full_match(trim(regexp_extract(location, ',([^,]*)$', 1)), '[A-Z]{2}')
            THEN trim(regexp_extract(location, ',([^,]*)$', 1)) END AS state,
       count(job_id) AS postings, count(DISTINCT job_id) AS distinct_jobs
FROM job_postings GROUP BY 1"""

ENGAGEMENT_BY_TITLE = _with(POSTINGS_CTE, CURRENT_CTE) + """
SELECT title, count(*) AS postings, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
       CAST(coalesce(sum(applies), 0) AS BIGINT) AS total_applies,
       CASE WHEN coalesce(sum(views) FILTER (WHERE views IS NOT NULL AND applies IS NOT NULL), 0) = 0 THEN NULL
            ELSE sum(applies) FILTER (WHERE views IS NOT NULL AND applies IS NOT NULL)
                 / sum(views) FILTER (WHERE views IS NOT NULL AND applies IS NOT NULL) END AS apply_rate
FROM cur GROUP BY title"""

APPLICATION_TYPE_SPLIT = """
SELECT application_type, count(job_id) AS postings,
       count(job_id) FILTER (WHERE max_salary IS NOT NULL OR med_salart IS NOT NULL) AS with_salary,
       CASE WHEN count(job_id) = 0 THEN NULL ELSE
         count(job_id) FILTER (WHERE max_salary IS NOT NULL OR med_salart IS NOT NULL) / count(job_id) END AS salary_share
FROM job_postings GROUP BY application_type"""

SALARY_BAND_HISTOGRAM = _with(POSTINGS_CTE, ANNUAL_CTE) + """
SELECT CAST(floor(annual_max / 10000) * 10000 AS BIGINT) AS band_start, count(*) AS postings,
       count(DISTINCT job_id) AS distinct_jobs
FROM a GROUP BY 1 ORDER BY 1"""

SALARY_OUTLIERS_BY_TITLE = _with(POSTINGS_CTE, ANNUAL_CTE) + """,
st AS (SELECT title, count(*) AS n, avg(annual_max) AS title_mean, stddev_pop(annual_max) AS title_std
       FROM a WHERE title IS NOT NULL GROUP BY title HAVING count(*) >= 10)
SELECT a.job_id, a.title, a.annual_max, st.title_mean, st.title_std
FROM a JOIN st ON a.title = st.title WHERE a.annual_max > st.title_mean + 3 * st.title_std"""

POSTING_TIME_TO_CLOSE = _with(POSTINGS_CTE, CURRENT_CTE) + """
SELECT formatted_work_type, count(*) AS postings, count(close_time) AS closed,
       avg(epoch_ms(coalesce(close_time, expiry)) - epoch_ms(listed_time)) / 86400000.0 AS avg_days,
       max(epoch_ms(coalesce(close_time, expiry)) - epoch_ms(listed_time)) / 86400000.0 AS max_days
FROM cur WHERE listed_time IS NOT NULL AND coalesce(close_time, expiry) IS NOT NULL
GROUP BY formatted_work_type"""

REPOST_INTERVALS = _with(POSTINGS_CTE) + """
SELECT job_id, count(DISTINCT listed_time) AS versions, min(listed_time) AS first_listed,
       max(listed_time) AS last_listed,
       (epoch_ms(max(listed_time)) - epoch_ms(min(listed_time))) / 86400000.0 / (count(DISTINCT listed_time) - 1) AS avg_gap_days
FROM p WHERE job_id IS NOT NULL AND listed_time IS NOT NULL GROUP BY job_id HAVING count(DISTINCT listed_time) >= 2"""

LISTING_LAG_BY_INDUSTRY = _with(POSTINGS_CTE, CI_CTE) + """,
j AS (SELECT ci.industry, (epoch_ms(p.listed_time) - epoch_ms(p.original_listed_time)) / 86400000.0 AS lag
      FROM p JOIN ci ON p.company_id = ci.company_id
      WHERE p.original_listed_time IS NOT NULL AND p.listed_time IS NOT NULL)
SELECT industry, count(*) AS rows, count(*) FILTER (WHERE lag > 0) AS relisted, avg(lag) AS avg_lag_days,
       max(lag) AS max_lag_days
FROM j GROUP BY industry"""

OPEN_POSTINGS_AS_OF = _with(POSTINGS_CTE, CURRENT_CTE) + """
SELECT company_id, count(*) AS open_postings FROM cur
WHERE listed_time <= TIMESTAMP '2024-06-30 00:00:00' AND coalesce(close_time, expiry) > TIMESTAMP '2024-06-30 00:00:00'
GROUP BY company_id"""

COMPANY_MONTHLY_RANK = _with(POSTINGS_CTE) + """,
m AS (SELECT CAST(date_trunc('month', listed_time) AS DATE) AS month, company_id, count(*) AS postings
      FROM p WHERE job_id IS NOT NULL AND company_id IS NOT NULL AND listed_time IS NOT NULL GROUP BY 1, 2)
SELECT month, company_id, postings, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY postings DESC) AS rank FROM m) WHERE rank <= 5"""

COMPANY_PROFILE = _with(POSTINGS_CTE, SNAPSHOTS_CTE) + """,
lat AS (SELECT company_id, employee_count FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC, employee_count DESC,
                               follower_count DESC NULLS LAST) AS rn
  FROM s WHERE employee_count IS NOT NULL) WHERE rn = 1),
ind AS (SELECT CAST(company_id AS BIGINT) AS company_id, list_sort(list(DISTINCT upper(trim(industry)))) AS industries
        FROM company_industries WHERE industry IS NOT NULL GROUP BY 1),
spe AS (SELECT CAST(company_id AS BIGINT) AS company_id, count(DISTINCT upper(trim(speciality))) AS n
        FROM company_specialities GROUP BY 1),
pos AS (SELECT company_id, count(DISTINCT job_id) AS n FROM p WHERE company_id IS NOT NULL GROUP BY 1),
co AS (SELECT CAST(company_id AS BIGINT) AS company_id, max(upper(trim(name))) AS name,
              max(CAST(round(company_size) AS BIGINT)) AS company_size FROM companies GROUP BY 1)
SELECT co.company_id, co.name, co.company_size, coalesce(ind.industries, []) AS industries,
       CAST(coalesce(spe.n, 0) AS BIGINT) AS n_specialities, lat.employee_count AS latest_employee_count,
       CAST(coalesce(pos.n, 0) AS BIGINT) AS distinct_postings
FROM co LEFT JOIN ind ON co.company_id = ind.company_id LEFT JOIN spe ON co.company_id = spe.company_id
LEFT JOIN lat ON co.company_id = lat.company_id LEFT JOIN pos ON co.company_id = pos.company_id"""

def _bad_number(col: str) -> str:
    return f"({col} IS NOT NULL AND TRY_CAST({col} AS DOUBLE) IS NULL)"


_RULES = [
    ("job_id", "job_id", "(job_id IS NULL OR NOT regexp_full_match(job_id, '[0-9]+'))"),
    ("company_id", "company_name", _bad_number("company_name")),
    *[("number", c, _bad_number(c)) for c in ("max_salary", "med_salart", "min_salary", "applies", "views")],
    *[("time", c, _bad_number(c)) for c in ("original_listed_time", "expiry", "close_time", "listed_time")],
    ("flag", "sponsored", "(sponsored IS NOT NULL AND TRY_CAST(sponsored AS BOOLEAN) IS NULL)"),
    ("flag", "remote_allowed", _bad_number("remote_allowed")),
    ("salary_range", "min_salary",
     "(TRY_CAST(min_salary AS DOUBLE) IS NOT NULL AND TRY_CAST(max_salary AS DOUBLE) IS NOT NULL"
     " AND TRY_CAST(min_salary AS DOUBLE) > TRY_CAST(max_salary AS DOUBLE))"),
]

VALIDATE_JOB_POSTINGS = "\nUNION ALL\n".join(
    f"SELECT job_id, '{rule}' AS rule, '{col}' AS \"column\", {col} AS bad_value FROM job_postings WHERE {cond}"
    for rule, col, cond in _RULES
)

_POSTING_COLUMNS = (
    "job_id", "company_name", "title", "description", "max_salary", "med_salart", "min_salary", "pay_period",
    "formatted_work_type", "location", "applies", "original_listed_time", "remote_allowed", "views",
    "job_posting_url", "application_url", "application_type", "expiry", "close_time",
    "formatted_experience_level", "skills_desc", "listed_time", "posting_domain", "sponsored", "work_type",
    "currency", "compensation_type",
)

COLUMN_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_full_match({c}, '\\s*')) AS empties, "
    f"count(DISTINCT {c}) AS distinct_values "
    f"FROM job_postings"
    for c in _POSTING_COLUMNS
)

DESCRIPTION_TERM_FREQUENCY = r"""
WITH d AS (SELECT DISTINCT job_id, description FROM job_postings WHERE job_id IS NOT NULL AND description IS NOT NULL),
w AS (SELECT job_id, description, unnest(regexp_extract_all(lower(description), '[\pL\p{Nd}]+')) AS word FROM d),
c AS (SELECT job_id, description, word, count(*) AS n FROM w GROUP BY 1, 2, 3)
SELECT word, count(*) AS documents, CAST(sum(n) AS BIGINT) AS occurrences FROM c GROUP BY word
ORDER BY documents DESC, word LIMIT 100"""

SALARY_BY_STATE = _with(POSTINGS_CTE, ANNUAL_CTE) + """
SELECT CASE WHEN strpos(location, ',') > 0
             AND regexp_full_match(trim(regexp_extract(location, ',([^,]*)$', 1)), '[A-Z]{2}')
            THEN trim(regexp_extract(location, ',([^,]*)$', 1)) END AS state,
       count(*) AS postings, avg(annual_max) AS avg_annual_max, median(annual_max) AS median_annual_max
FROM a GROUP BY 1"""

BENEFIT_SHARE_BY_INDUSTRY = _with(POSTINGS_CTE) + """,
ji AS (SELECT DISTINCT p.job_id, upper(trim(x.industry)) AS industry
       FROM p JOIN company_industries x ON p.company_id = CAST(x.company_id AS BIGINT)
       WHERE p.job_id IS NOT NULL AND x.industry IS NOT NULL),
tot AS (SELECT industry, count(*) AS jobs_total FROM ji GROUP BY 1),
jb AS (SELECT DISTINCT job_id, type FROM benefits WHERE type IS NOT NULL)
SELECT ji.industry, jb.type, count(*) AS jobs_with_benefit, tot.jobs_total, count(*) / tot.jobs_total AS share
FROM ji JOIN jb ON ji.job_id = jb.job_id JOIN tot ON ji.industry = tot.industry
GROUP BY ji.industry, jb.type, tot.jobs_total"""

MONTHLY_SKILL_DEMAND = _with(POSTINGS_CTE) + """,
m AS (SELECT DISTINCT job_id, CAST(date_trunc('month', listed_time) AS DATE) AS month FROM p
      WHERE job_id IS NOT NULL AND listed_time IS NOT NULL),
js AS (SELECT DISTINCT job_id, upper(trim(skill_abr)) AS skill FROM job_skills)
SELECT m.month, js.skill, count(DISTINCT js.job_id) AS jobs FROM js JOIN m ON js.job_id = m.job_id GROUP BY 1, 2"""

# Query name -> statement, for every job stated here.
DUCKDB_STATEMENTS: dict[str, str] = {
    "silver_job_postings": SILVER_JOB_POSTINGS,
    "silver_companies": SILVER_COMPANIES,
    "silver_benefits": SILVER_BENEFITS,
    "silver_company_industries": SILVER_COMPANY_INDUSTRIES,
    "silver_company_specialities": SILVER_COMPANY_SPECIALITIES,
    "silver_employee_counts": SILVER_EMPLOYEE_COUNTS,
    "silver_job_industries": SILVER_JOB_INDUSTRIES,
    "silver_skills": SILVER_SKILLS,
    "fact_job_analysis_by_industry": FACT_JOB_ANALYSIS_BY_INDUSTRY,
    "fact_postings_by_company_size": FACT_POSTINGS_BY_COMPANY_SIZE,
    "fact_postings_by_industry": FACT_POSTINGS_BY_INDUSTRY,
    "fact_postings_by_work_type": FACT_POSTINGS_BY_WORK_TYPE,
    "report_company_sizes": REPORT_COMPANY_SIZES,
    "report_top_industries": REPORT_TOP_INDUSTRIES,
    "report_work_types": REPORT_WORK_TYPES,
    "report_industry_list": REPORT_INDUSTRY_LIST,
    "report_industry_detail": REPORT_INDUSTRY_DETAIL,
    "report_top_titles": REPORT_TOP_TITLES,
    "report_top_salaries": REPORT_TOP_SALARIES,
    "report_top_titles_all": REPORT_TOP_TITLES_ALL,
    "report_top_salaries_all": REPORT_TOP_SALARIES_ALL,
    "report_work_type_share": REPORT_WORK_TYPE_SHARE,
    "top_companies_by_postings": TOP_COMPANIES_BY_POSTINGS,
    "postings_per_month": POSTINGS_PER_MONTH,
    "daily_postings_rolling_7d": DAILY_POSTINGS_ROLLING_7D,
    "salary_stats_by_pay_period": SALARY_STATS_BY_PAY_PERIOD,
    "annualized_salary_by_title": ANNUALIZED_SALARY_BY_TITLE,
    "salary_median_by_industry": SALARY_MEDIAN_BY_INDUSTRY,
    "skill_demand_by_industry": SKILL_DEMAND_BY_INDUSTRY,
    "top_skills_per_industry": TOP_SKILLS_PER_INDUSTRY,
    "skill_pair_cooccurrence": SKILL_PAIR_COOCCURRENCE,
    "benefit_share_by_company_size": BENEFIT_SHARE_BY_COMPANY_SIZE,
    "benefits_per_posting": BENEFITS_PER_POSTING,
    "postings_by_job_industry_id": POSTINGS_BY_JOB_INDUSTRY_ID,
    "top_specialities_per_industry": TOP_SPECIALITIES_PER_INDUSTRY,
    "remote_share_by_industry": REMOTE_SHARE_BY_INDUSTRY,
    "experience_level_by_industry_pivot": EXPERIENCE_LEVEL_BY_INDUSTRY_PIVOT,
    "work_type_by_company_size_pivot": WORK_TYPE_BY_COMPANY_SIZE_PIVOT,
    "industry_size_rollup": INDUSTRY_SIZE_ROLLUP,
    "latest_employee_count": LATEST_EMPLOYEE_COUNT,
    "employee_growth_by_company": EMPLOYEE_GROWTH_BY_COMPANY,
    "follower_monthly_change": FOLLOWER_MONTHLY_CHANGE,
    "postings_with_headcount_asof": POSTINGS_WITH_HEADCOUNT_ASOF,
    "company_profile": COMPANY_PROFILE,
    "companies_with_multiple_industries": COMPANIES_WITH_MULTIPLE_INDUSTRIES,
    "industry_label_variants": INDUSTRY_LABEL_VARIANTS,
    "company_count_by_country": COMPANY_COUNT_BY_COUNTRY,
    "orphan_postings": ORPHAN_POSTINGS,
    "duplicate_postings_report": DUPLICATE_POSTINGS_REPORT,
    "title_normalization_map": TITLE_NORMALIZATION_MAP,
    "keyword_search_postings": KEYWORD_SEARCH_POSTINGS,
    "postings_by_state": POSTINGS_BY_STATE,
    "engagement_by_title": ENGAGEMENT_BY_TITLE,
    "application_type_split": APPLICATION_TYPE_SPLIT,
    "salary_band_histogram": SALARY_BAND_HISTOGRAM,
    "salary_outliers_by_title": SALARY_OUTLIERS_BY_TITLE,
    "posting_time_to_close": POSTING_TIME_TO_CLOSE,
    "repost_intervals": REPOST_INTERVALS,
    "listing_lag_by_industry": LISTING_LAG_BY_INDUSTRY,
    "open_postings_as_of": OPEN_POSTINGS_AS_OF,
    "company_monthly_rank": COMPANY_MONTHLY_RANK,
    "validate_job_postings": VALIDATE_JOB_POSTINGS,
    "column_null_profile": COLUMN_NULL_PROFILE,
    "description_term_frequency": DESCRIPTION_TERM_FREQUENCY,
    "salary_by_state": SALARY_BY_STATE,
    "benefit_share_by_industry": BENEFIT_SHARE_BY_INDUSTRY,
    "monthly_skill_demand": MONTHLY_SKILL_DEMAND,
}
