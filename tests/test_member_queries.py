"""Member and manifest jobs against their DuckDB reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from scicorpus.plans import members
from scicorpus.plans.members_sql import MEMBER_QUERIES_SQL

from conftest import assert_same_rows, duckdb_rows, spark_rows, tables

JOBS = {
    "select_archives": members.select_archives_job,
    "expand_archives": members.expand_archives_job,
    "decode_members": members.decode_members_job,
    "read_manifests": members.read_manifests_job,
    "license_filter": members.license_filter_job,
    "license_summary": members.license_summary_job,
    "manifest_join": members.manifest_join_job,
    "listed_member_status": members.listed_member_status_job,
    "unlisted_members": members.unlisted_members_job,
    "latest_per_name": members.latest_per_name_job,
    "name_collisions": members.name_collisions_job,
    "batch_member_counts": members.batch_member_counts_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, folder):
    root = tables(folder)
    got = spark_rows(JOBS[name](spark, root))
    want = duckdb_rows(MEMBER_QUERIES_SQL[name], root)
    assert_same_rows(got, want)
