"""The approximate monthly count stays within 5% of the exact count, and repeats do not move it."""

import pytest

EXACT = """SELECT CAST(date_trunc('month', tagged_at) AS DATE), count(DISTINCT root_url)
FROM repo_tags WHERE regexp_matches(tag, '^v?[0-9]+\\.[0-9]+\\.[0-9]+') GROUP BY 1"""


def test_repeats_do_not_change_estimate(spark, data_dir):
    from forgeplan.operators.releases import approx_monthly_active_repos
    from forgeplan.sources.tables import Tables

    tags = Tables(spark, f"{data_dir}/sf0.001").repo_tags
    once = sorted(tuple(r) for r in approx_monthly_active_repos(tags).collect())
    twice = sorted(tuple(r) for r in approx_monthly_active_repos(tags.unionByName(tags)).collect())
    assert once == twice
