"""Mount checks before the nightly run, accounts of one person, and assembled role lists."""

import pytest

from forgeplan.operators.links import IncompleteInventory
from forgeplan.operators.members import with_role_ids
from forgeplan.operators.mounts import mount_check, require_mounts
from forgeplan.operators.people import person_accounts
from forgeplan.queries.reconcile import run_both
from forgeplan.schemas import NAMED_SETTINGS
from forgeplan.sources.tables import Tables


def states(t):
    checked = mount_check(t.forge_repos, t.named_settings, t.fs_entries, t.repo_links)
    return {r.forge: r.state for r in checked.collect()}, checked


def test_nightly_run_stops_when_a_forge_is_not_mounted(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    gone = t.with_table("fs_entries", t.fs_entries.filter("path NOT LIKE '/srv/named%'"))
    assert states(gone)[0] == {"hashed": "ok", "named": "unmounted"}
    with pytest.raises(IncompleteInventory, match="named"):
        run_both(gone, f"{scratch}/night")


@pytest.mark.parametrize("rows", [[], [(1, "paths", "a", "/srv/named"), (2, "paths", "b", "/srv/other")]])
def test_the_named_forge_needs_exactly_one_folder(spark, data_dir, rows):
    t = Tables(spark, f"{data_dir}/sf0.001")
    found, checked = states(t.with_table("named_settings", spark.createDataFrame(rows, NAMED_SETTINGS)))
    assert found == {"hashed": "ok", "named": "no_base"}
    with pytest.raises(IncompleteInventory):
        require_mounts(checked)


def test_people_are_found_along_chains_of_shared_addresses(spark):
    users = spark.createDataFrame([(i,) for i in range(1, 42)], "id bigint")
    # Account i shares one address with account i + 1; the last one has none.
    chain = [(i, f"M{i}@x") for i in range(1, 40)] + [(i + 1, f"m{i}@X") for i in range(1, 40)] + [(41, None), (41, "")]
    emails = spark.createDataFrame(chain, "user_id bigint, address string")
    forge = spark.createDataFrame([("hashed", 7, "m39@x"), ("named", 7, None), ("named", 8, "")], "forge string, user_id bigint, email string")
    found = {(r.system, r.account_id): (r.person, r.n_accounts) for r in person_accounts(users, emails, forge).collect()}
    assert {found[("tracker", i)] for i in range(1, 41)} == {found[("hashed", 7)]} == {("hashed:7", 41)}
    assert found[("tracker", 41)] == ("tracker:41", 1)
    assert found[("named", 7)] == ("named:7", 1) and found[("named", 8)] == ("named:8", 1)


def test_role_lists_are_put_together(spark):
    members = spark.createDataFrame([(1, 5, 9), (2, 6, 9)], "id bigint, user_id bigint, project_id bigint")
    roles = spark.createDataFrame([(1, 4), (1, 3), (1, 4), (7, 1)], "member_id bigint, role_id bigint")
    assert sorted(tuple(r) for r in with_role_ids(members, roles).collect()) == [(1, 5, 9, [3, 4]), (2, 6, 9, [])]
