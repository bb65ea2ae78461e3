"""Hand-built cases for the link rules: existence, mismatch, unlinked candidates, owners, orphans."""

from forgeplan.operators import docs as D
from forgeplan.operators import forge
from forgeplan.operators import links as L
from forgeplan.schemas import EMAIL_ADDRESSES, FORGE_REPOS, FORGE_USERS, FS_ENTRIES, PROJECTS, REPO_LINKS, TRACKER_USERS


def link(i, project, url, root_url, vtype="Git"):
    return (i, project, url, root_url, vtype, "", 1, None, None)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_existence_rules(spark):
    links = spark.createDataFrame([
        link(1, 10, None, "/r/a", "Git"),            # url missing, root_url exists: kept
        link(2, 10, "", "", "Repository::Git"),      # nothing to test: broken
        link(3, 11, "/r/a/", "/gone", "Git"),        # trailing slash still names /r/a
        link(4, 12, "/r/hg", None, "Mercurial"),     # folder exists but no .hg: broken
        link(5, 12, "/r/hg2", "/x", "Mercurial"),    # has .hg: kept
        link(6, 13, "/gone", "/gone", "Repository::Subversion"),  # unchecked type
    ], REPO_LINKS)
    fs = spark.createDataFrame([
        ("/r/a", "dir", 1, None, None), ("/r/hg", "dir", 1, None, None), ("/r//hg2/.hg/", "dir", 1, None, None),
        ("/r/a", "dir", 1, None, None),
    ], FS_ENTRIES)
    assert ids(L.broken_links(links, fs, L.GIT)) == [2]
    assert ids(L.broken_links(links, fs, L.MERCURIAL)) == [4]


def test_mismatch_rules(spark):
    links = spark.createDataFrame([
        link(1, 10, "/F/Repo.git", None, "Subversion"),  # any type, path case ignored, names differ
        link(2, 11, None, "/f/repo.git"),                 # names equal ignoring case
        link(3, 99, "/f/repo.git", None),                 # project row missing: never listed
        link(4, 12, "/f/other.git", None),                # not a forge path
    ], REPO_LINKS)
    projects = spark.createDataFrame(
        [(10, "Other", "p10", 1, None, True, None, None, None), (11, "REPO", "p11", 1, None, True, None, None, None),
         (12, "x", "p12", 1, None, True, None, None, None)], PROJECTS)
    repos = spark.createDataFrame([("/f/repo.git", "repo")], "path string, name string")
    assert ids(L.mismatched_links(links, projects, repos)) == [1]


def test_unlinked_candidates(spark):
    links = spark.createDataFrame([link(1, 10, "/F/A.git", None, "Repository::Subversion"), link(2, 20, None, None)], REPO_LINKS)
    cands = spark.createDataFrame(
        [(10, "/f/b.git", "t"), (11, "/f/a.git", "t"), (12, "/f/c.git", "t"), (20, "/f/d.git", "t")],
        "project_id bigint, path string, type string",
    )
    got = sorted(tuple(r) for r in L.without_linked(cands, links).collect())
    assert got == [(12, "/f/c.git", "t")]


def test_owner_accounts_need_default_address_of_a_user(spark):
    repos = spark.createDataFrame([
        ("hashed", 1, "a", "h1", "git", 100, None, None), ("hashed", 2, "b", "h2", "git", 101, None, None),
        ("hashed", 3, "c", "h3", "git", 102, None, None), ("hashed", 4, "d", "h4", "git", None, None, None),
        ("named", 5, "g/e", None, "hg", 100, None, None),
    ], FORGE_REPOS)
    users = spark.createDataFrame([
        ("hashed", 100, "Dev@Example.org", "dev", None), ("hashed", 101, "alt@example.org", "x", None),
        ("hashed", 102, "team@example.org", "t", None), ("named", 100, "dev@example.org", "dev", None),
    ], FORGE_USERS)
    # Made-up accounts and addresses for the test.
    emails = spark.createDataFrame([
        (1, 7, "dev@example.org", 1, True, None), (2, 7, "alt@example.org", 0, True, None),
        (3, 8, "team@example.org", 1, True, None), (4, 9, "dev@example.org", 1, True, None),
    ], EMAIL_ADDRESSES)
    tracker = spark.createDataFrame(
        [(7, "dev", "User", 1, False, None, None), (8, "team", "Group", 1, False, None, None), (9, "old", "User", 3, False, None, None)],
        TRACKER_USERS,
    )
    hashed = sorted(tuple(r) for r in forge.resolve_owner_accounts_hashed(repos, users, emails, tracker).collect())
    assert hashed == [(1, 7), (1, 9)]
    named = sorted(tuple(r) for r in forge.resolve_owner_accounts_named(repos, users, emails, tracker).collect())
    assert named == [(5, 7)]


def test_orphans_keep_dot_entries_and_need_module_and_link(spark):
    markers = spark.createDataFrame([(".keep", None), ("a", "1.0"), ("b", None), ("A", None)], "entry string, marker string")
    targets = spark.createDataFrame([(1, 1, "b", "B", "Git", "/r")], "link_id long, project_id long, identifier string, name string, type string, root_url string")
    assert sorted(r.entry for r in D.orphan_docs(markers, targets).collect()) == ["A", "a"]
