"""Stored-table jobs: a replay stopped and resumed equals one replay; reruns of the site job
replace its reports with identical ones."""

import datetime as dt
import os

from retailflow.plans import replay_jobs, site_jobs
from retailflow.sources.store import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resumed_replay_equals_one_replay(spark, sf001, scratch):
    cut = dt.datetime(2026, 11, 23)
    whole = replay_jobs.run_process_commands(spark, sf001, os.path.join(scratch, "whole"))
    parts = os.path.join(scratch, "parts")
    replay_jobs.run_process_commands(spark, sf001, parts, until=cut)
    resumed = replay_jobs.run_process_commands(spark, sf001, parts, since=cut)
    for name in ("auctions", "bids", "rejects"):
        assert rows(resumed[name]) == rows(whole[name]), name


def test_site_job_rerun_replaces_reports(spark, sf001, scratch):
    out = os.path.join(scratch, "sites")
    first = rows(site_jobs.run_site_selection(spark, sf001, out))
    reports = {n: rows(read_table(spark, os.path.join(out, n))) for n in site_jobs.REPORTS}
    second = rows(site_jobs.run_site_selection(spark, sf001, out))
    assert first == second
    for n in site_jobs.REPORTS:
        assert rows(read_table(spark, os.path.join(out, n))) == reports[n], n
    assert len(first) == 2
