"""Small made-up source files for loading tests."""

from __future__ import annotations

import json
import os

from jobgrid.sources.specs import JOB_POSTINGS


def write(path: str, name: str, text: str) -> None:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def posting_csv(rows: list[dict]) -> str:
    """Postings CSV text; unspecified fields are empty (NULL)."""
    lines = [",".join(JOB_POSTINGS.columns)]
    for r in rows:
        fields = []
        for c in JOB_POSTINGS.columns:
            v = r.get(c)
            fields.append("" if v is None else '"' + str(v).replace('"', '""') + '"')
        lines.append(",".join(fields))
    return "\n".join(lines) + "\n"


def write_sources(root: str, postings: list[dict], tag: str = "a") -> None:
    """One file per source under ``root/<source>``; made-up companies and labels."""
    write(f"{root}/job_postings", f"postings-{tag}.csv", posting_csv(postings))
    if tag == "a":
        write(f"{root}/companies", "companies-a.json", json.dumps([
            {"company_id": 10, "name": "Acme ", "company_size": 7.0, "state": "0", "city": "Springfield", "zip_code": "0"},
            {"company_id": 20, "name": "Beta", "company_size": 0.0, "state": "CA"},
            {"company_id": 20, "name": "Beta", "company_size": 0.0, "state": "CA"},
        ]))
        write(f"{root}/company_industries", "ci-a.json", json.dumps([
            {"company_id": 10, "industry": "Software"}, {"company_id": 10, "industry": "Retail "},
            {"company_id": 20, "industry": None},
        ]))
        write(f"{root}/company_specialities", "cs-a.json", json.dumps([
            {"company_id": 10, "speciality": "cloud, data"}, {"company_id": 20, "speciality": "Care"},
        ]))
        write(f"{root}/employee_counts", "ec-a.csv",
              "company_id,employee_count,follower_count,time_recorded\n10,100,5,1700000000\n10,120.0,,1700086400\n")
        write(f"{root}/benefits", "b-a.csv", 'job_id,inferred,type\n1,0,401(k)\n1,1,"Dental, vision"\n')
        write(f"{root}/job_industries", "ji-a.json", json.dumps([{"job_id": 1, "industry_id": 96}, {"job_id": 2}]))
        write(f"{root}/job_skills", "js-a.csv", "job_id,skill_abr\n1,IT\n2,sale\n")


FIRST = [
    {"job_id": "1", "company_name": "10.0", "title": "Data Engineer (Remote)", "max_salary": "100000",
     "formatted_work_type": "Full-time", "listed_time": "1700000000000.0", "sponsored": "0", "remote_allowed": "1.0"},
    {"job_id": "2", "company_name": "20", "title": "Nurse", "max_salary": "22.5", "formatted_work_type": "Part-time",
     "listed_time": "1.7E+12", "description": 'Says "hi",\nthen leaves'},
    {"job_id": "3", "company_name": None, "title": None},
]
SECOND = [
    {"job_id": "4", "company_name": "10", "title": "Nurse", "max_salary": "90000", "formatted_work_type": "Contract"},
]
