"""Exactly-once file loading: reruns, rewrites in place, stops and restarts."""

from __future__ import annotations

import os
import time

from jobgrid.plans.incremental import load_new_files, read_loaded, start_load
from jobgrid.sources.specs import JOB_SKILLS
from tests.sources import write


def skills_file(n0: int, n: int) -> str:
    return "job_id,skill_abr\n" + "".join(f"{i},S{i % 3}\n" for i in range(n0, n0 + n))


def test_each_file_loads_once(spark, scratch_dir):
    landing, table, progress = f"{scratch_dir}/in", f"{scratch_dir}/t", f"{scratch_dir}/p"
    write(landing, "a.csv", skills_file(0, 5))
    write(landing, "ignored.txt", "not,a\nskills,file\n")
    load_new_files(spark, JOB_SKILLS, landing, table, progress)
    assert read_loaded(spark, JOB_SKILLS, table).count() == 5
    load_new_files(spark, JOB_SKILLS, landing, table, progress)
    assert read_loaded(spark, JOB_SKILLS, table).count() == 5
    write(landing, "b.csv", skills_file(5, 3) + "5,S2\n")  # a repeated row is data and stays
    load_new_files(spark, JOB_SKILLS, landing, table, progress)
    assert read_loaded(spark, JOB_SKILLS, table).count() == 9
    # A file rewritten in place under a loaded name is not loaded again.
    time.sleep(1.1)
    write(landing, "a.csv", skills_file(100, 50))
    load_new_files(spark, JOB_SKILLS, landing, table, progress)
    assert read_loaded(spark, JOB_SKILLS, table).count() == 9


def test_restart_after_stop_loses_and_repeats_nothing(spark, scratch_dir):
    landing, table, progress = f"{scratch_dir}/in", f"{scratch_dir}/t", f"{scratch_dir}/p"
    for k in range(4):
        write(landing, f"f{k}.csv", skills_file(k * 10, 10))
        os.utime(os.path.join(landing, f"f{k}.csv"), (1_700_000_000 + k, 1_700_000_000 + k))
    q = start_load(spark, JOB_SKILLS, landing, table, progress, max_files_per_trigger=1, continuous=True)
    deadline = time.time() + 60
    while time.time() < deadline and not q.recentProgress:
        time.sleep(0.1)
    q.stop()
    partial = read_loaded(spark, JOB_SKILLS, table).count()
    assert 0 < partial <= 40
    load_new_files(spark, JOB_SKILLS, landing, table, progress)
    assert read_loaded(spark, JOB_SKILLS, table).count() == 40
