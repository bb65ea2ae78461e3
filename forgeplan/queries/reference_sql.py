"""Reference SQL (DuckDB dialect) stating what each job returns.

The statements are written in the plain form of each rule (OR conditions, NOT EXISTS,
correlated subqueries, a recursive walk for the first-come matching), independent of
the join rewrites the Spark jobs use, so comparing the two checks those rewrites.
Tables are referenced by their names. Shared pieces are common table expressions
assembled into one statement per job.
"""

from __future__ import annotations

import re

ALLOWED_ROLE_KEYS = "('ответственный', 'менеджер', 'major', 'manager', 'responsible')"
HASHED_BASE = "/var/forge/repositories"
NAMED_BASE = "/srv/named"
DOC_ROOT = "/var/doc/tracker"


def norm(x: str) -> str:
    """Collapse runs of '/' and drop a trailing '/'."""
    return f"regexp_replace(regexp_replace({x}, '/+', '/', 'g'), '/$', '')"


def short_name(x: str) -> str:
    return f"regexp_extract(regexp_replace({x}, '/$', ''), '[^/]*$')"


def nat(x: str) -> str:
    """String key whose binary order is the version order of one string (see functions.versions)."""
    enc = "replace(regexp_replace(regexp_replace(regexp_extract(p, '^[^0-9]*'), '([^A-Za-z~])', '3\\1', 'g'), '([A-Za-z])', '2\\1', 'g'), '~', '0')"
    digits = "ltrim(regexp_extract(p, '[0-9]*$'), '0')"
    piece = f"{enc} || '1' || lpad(CAST(length({digits}) AS VARCHAR), 10, '0') || {digits}"
    key = f"array_to_string(list_transform(regexp_extract_all({x}, '([^0-9]+[0-9]*|[0-9]+)'), lambda p: {piece}), '')"
    # The empty string has one piece, an empty run with value zero (it equals '0').
    return f"(CASE WHEN {x} = '' THEN '10000000000' ELSE {key} END || '1')"


def stem(x: str) -> str:
    return f"regexp_replace({x}, '(\\.[A-Za-z~][A-Za-z0-9~]*)*$', '')"


RELEASE = "regexp_matches(tag, '^v?[0-9]+\\.[0-9]+\\.[0-9]+')"

AUTHORIZED = f"""authorized AS (
  SELECT DISTINCT m.user_id, m.project_id FROM members m
  WHERE EXISTS (SELECT 1 FROM tracker_roles r
                WHERE list_contains(m.role_ids, r.id) AND lower(r.name) IN {ALLOWED_ROLE_KEYS}))"""

HASHED_PATHS = f"""hashed_paths AS (
  SELECT repo_id, repo_name, '{HASHED_BASE}/' || hashed_path || '.git' AS path, 'Repository::Git' AS type
  FROM forge_repos WHERE forge = 'hashed')"""

NAMED_PATHS = f"""named_paths AS (
  SELECT repo_id, repo_name, '{NAMED_BASE}/' || repo_name AS path, {short_name('repo_name')} AS name,
         CASE repo_type WHEN 'hg' THEN 'Repository::Mercurial' WHEN 'git' THEN 'Repository::Git' ELSE repo_type END AS type
  FROM forge_repos WHERE forge = 'named')"""


def owner_matches(forge: str, active: bool) -> str:
    status = " AND tu.status = 1" if active else ""
    return f"""SELECT DISTINCT r.repo_id, e.user_id
  FROM forge_repos r
  JOIN forge_users u ON u.forge = r.forge AND u.user_id = r.owner_id
  JOIN email_addresses e ON e.is_default = 1 AND lower(e.address) = lower(u.email)
  JOIN tracker_users tu ON tu.id = e.user_id AND tu.type = 'User'{status}
  WHERE r.forge = '{forge}'"""


OWNER_HASHED = f"owner_hashed AS ({owner_matches('hashed', False)})"
OWNER_NAMED = f"owner_named AS (SELECT repo_id, min(user_id) AS user_id FROM ({owner_matches('named', True)}) GROUP BY repo_id)"

MATCH_HASHED = """match_hashed AS (
  SELECT DISTINCT r.repo_id, p.id AS project_id FROM forge_repos r JOIN projects p ON lower(p.name) = lower(r.repo_name)
  WHERE r.forge = 'hashed')"""

MATCH_NAMED = """match_named AS (
  SELECT n.repo_id, min(p.id) AS project_id FROM named_paths n JOIN projects p ON lower(p.name) = lower(n.name) AND p.status = 1
  GROUP BY n.repo_id)"""

CANDS_HASHED = """cands_hashed AS (
  SELECT DISTINCT mp.project_id, h.path, h.type
  FROM match_hashed mp JOIN owner_hashed oa ON oa.repo_id = mp.repo_id JOIN hashed_paths h ON h.repo_id = mp.repo_id
  WHERE h.path IS NOT NULL
    AND EXISTS (SELECT 1 FROM authorized a WHERE a.user_id = oa.user_id AND a.project_id = mp.project_id))"""

CANDS_NAMED = """cands_named AS (
  SELECT DISTINCT mp.project_id, n.path, n.type
  FROM match_named mp JOIN owner_named oa ON oa.repo_id = mp.repo_id JOIN named_paths n ON n.repo_id = mp.repo_id
  WHERE EXISTS (SELECT 1 FROM authorized a WHERE a.user_id = oa.user_id AND a.project_id = mp.project_id))"""

DIRS = f"dirs AS (SELECT DISTINCT {norm('path')} AS d FROM fs_entries WHERE kind = 'dir')"


def broken(name: str, links: str, types: tuple[str, str], suffix: str) -> str:
    u = norm(f"l.url || '{suffix}'")
    r = norm(f"l.root_url || '{suffix}'")
    return f"""{name} AS (
  SELECT DISTINCT l.id FROM {links} l WHERE l.type IN ('{types[0]}', '{types[1]}')
    AND NOT EXISTS (SELECT 1 FROM dirs WHERE (l.url <> '' AND d = {u}) OR (l.root_url <> '' AND d = {r})))"""


def mismatched(name: str, links: str, repos: str, repo_name: str) -> str:
    return f"""{name} AS (
  SELECT DISTINCT l.id FROM {links} l JOIN projects p ON p.id = l.project_id
  JOIN {repos} x ON (lower(l.url) = lower(x.path) OR lower(l.root_url) = lower(x.path))
  WHERE lower(p.name) <> lower(x.{repo_name}))"""


RESOLVABLE_NAMED = """resolvable_named AS (
  SELECT * FROM named_paths n
  WHERE n.repo_id IN (SELECT repo_id FROM owner_named) AND n.repo_id IN (SELECT repo_id FROM match_named))"""


def unlinked(name: str, cands: str, links: str) -> str:
    return f"""{name} AS (
  SELECT c.* FROM {cands} c WHERE NOT EXISTS (
    SELECT 1 FROM {links} l
    WHERE l.project_id = c.project_id OR lower(l.url) = lower(c.path) OR lower(l.root_url) = lower(c.path)))"""


def greedy(name: str, source: str) -> str:
    """First-come matching: walk candidates in (project_id, path) order, keeping the accepted
    projects and lower-cased paths seen so far."""
    free = "NOT list_contains(w.projects, o.project_id) AND NOT list_contains(w.paths, lower(o.path))"
    return f"""{name}_ordered AS (
  SELECT *, row_number() OVER (ORDER BY project_id, path, type) AS rn FROM {source}),
{name}_walk(rn, projects, paths, accepted) AS (
  SELECT 0::BIGINT, []::BIGINT[], []::VARCHAR[], []::BIGINT[]
  UNION ALL
  SELECT o.rn,
         CASE WHEN {free} THEN list_append(w.projects, o.project_id) ELSE w.projects END,
         CASE WHEN {free} THEN list_append(w.paths, lower(o.path)) ELSE w.paths END,
         CASE WHEN {free} THEN list_append(w.accepted, o.rn) ELSE w.accepted END
  FROM {name}_walk w JOIN {name}_ordered o ON o.rn = w.rn + 1),
{name} AS (
  SELECT project_id, path, type FROM {name}_ordered
  WHERE list_contains((SELECT accepted FROM {name}_walk ORDER BY rn DESC LIMIT 1), rn))"""


def with_(*ctes: str, recursive: bool = False) -> str:
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",\n".join(ctes) + "\n"


HASHED_BASE_CTES = (AUTHORIZED, HASHED_PATHS, OWNER_HASHED, MATCH_HASHED, CANDS_HASHED)
NAMED_BASE_CTES = (AUTHORIZED, NAMED_PATHS, OWNER_NAMED, MATCH_NAMED, CANDS_NAMED, RESOLVABLE_NAMED)


def changes_hashed(prefix: str, links: str) -> tuple[str, ...]:
    """CTEs ending in ``{prefix}changes``: the hashed reconciliation of table ``links``."""
    p = prefix
    return (
        broken(f"{p}broken", links, ("Git", "Repository::Git"), ""),
        f"{p}survivors AS (SELECT * FROM {links} WHERE id NOT IN (SELECT id FROM {p}broken))",
        mismatched(f"{p}mism", f"{p}survivors", "hashed_paths", "repo_name"),
        f"{p}remaining AS (SELECT * FROM {p}survivors WHERE id NOT IN (SELECT id FROM {p}mism))",
        unlinked(f"{p}unlinked", "cands_hashed", f"{p}remaining"),
        greedy(f"{p}accepted", f"{p}unlinked"),
        f"""{p}changes AS (
  SELECT DISTINCT 'delete' AS action, 'broken' AS reason, id AS link_id, project_id, url AS path, type FROM {links}
  WHERE id IN (SELECT id FROM {p}broken)
  UNION ALL
  SELECT DISTINCT 'delete', 'mismatched', id, project_id, url, type FROM {p}survivors WHERE id IN (SELECT id FROM {p}mism)
  UNION ALL
  SELECT 'insert', 'new', NULL::BIGINT, project_id, path, type FROM {p}accepted)""",
    )


def changes_named(prefix: str, links: str) -> tuple[str, ...]:
    p = prefix
    return (
        broken(f"{p}broken", links, ("Mercurial", "Repository::Mercurial"), "/.hg"),
        f"{p}survivors AS (SELECT * FROM {links} WHERE id NOT IN (SELECT id FROM {p}broken))",
        mismatched(f"{p}mism", f"{p}survivors", "resolvable_named", "name"),
        f"{p}remaining AS (SELECT * FROM {p}survivors WHERE id NOT IN (SELECT id FROM {p}mism))",
        unlinked(f"{p}unlinked", "cands_named", f"{p}remaining"),
        greedy(f"{p}accepted", f"{p}unlinked"),
        f"""{p}changes AS (
  SELECT DISTINCT 'delete' AS action, 'broken' AS reason, id AS link_id, project_id, url AS path, type FROM {links}
  WHERE id IN (SELECT id FROM {p}broken)
  UNION ALL
  SELECT DISTINCT 'delete', 'mismatched', id, project_id, url, type FROM {p}survivors WHERE id IN (SELECT id FROM {p}mism)
  UNION ALL
  SELECT 'insert', 'new', NULL::BIGINT, project_id, path, type FROM {p}accepted)""",
    )


def applied(name: str, links: str, changes: str) -> str:
    return f"""{name} AS (
  SELECT id, project_id, url, root_url, type, path_encoding, is_default, identifier, created_on FROM {links}
  WHERE id NOT IN (SELECT link_id FROM {changes} WHERE action = 'delete')
  UNION ALL
  SELECT (SELECT max(id) FROM {links}) + project_id + 1, project_id, path, path, type, '', 1, NULL::VARCHAR, NULL::TIMESTAMP
  FROM {changes} WHERE action = 'insert')"""


SNAPSHOT_COLUMNS = "id, project_id, url, root_url, type, path_encoding, is_default"

MARKERS = f"""markers AS (
  SELECT e.entry,
         (SELECT max(regexp_replace(f.text, '\\n+$', '')) FROM fs_entries f
          WHERE f.kind = 'file' AND f.path = '{DOC_ROOT}/' || e.entry || '/tag') AS marker
  FROM (SELECT DISTINCT substr(path, {len(DOC_ROOT) + 2}) AS entry FROM fs_entries
        WHERE starts_with(path, '{DOC_ROOT}/') AND substr(path, {len(DOC_ROOT) + 2}) <> ''
          AND NOT contains(substr(path, {len(DOC_ROOT) + 2}), '/')) e)"""

TARGETS = """targets AS (
  SELECT DISTINCT l.id AS link_id, l.project_id, p.identifier, p.name, l.type, l.root_url
  FROM repo_links l JOIN projects p ON p.id = l.project_id
  WHERE EXISTS (SELECT 1 FROM enabled_modules m WHERE m.project_id = l.project_id AND m.name = 'redmine_embedded'))"""

PRIMARY = """primary_t AS (
  SELECT * FROM targets t WHERE t.link_id = (SELECT min(t2.link_id) FROM targets t2 WHERE t2.project_id = t.project_id))"""

RELEASES = f"releases AS (SELECT DISTINCT root_url, tag FROM repo_tags WHERE {RELEASE})"

RANKED = f"""ranked AS (
  SELECT root_url, tag, row_number() OVER (PARTITION BY root_url ORDER BY {nat(stem('tag'))} DESC, {nat('tag')} DESC, tag DESC) AS rank
  FROM releases)"""

LATEST = "latest AS (SELECT root_url, tag FROM ranked WHERE rank = 1)"

STALE = """stale AS (
  SELECT t.link_id, t.project_id, t.identifier, t.name, t.type, t.root_url, lt.tag, m.marker,
         CASE WHEN lt.tag IS NULL THEN 'no_tag' WHEN m.marker IS NOT DISTINCT FROM lt.tag THEN 'up_to_date' ELSE 'build' END AS status
  FROM primary_t t
  LEFT JOIN latest lt ON lt.root_url = t.root_url
       AND t.type IN ('Git', 'Repository::Git', 'Mercurial', 'Repository::Mercurial')
  LEFT JOIN markers m ON m.entry = t.identifier)"""

ORPHANS = """orphans AS (
  SELECT entry FROM markers WHERE NOT starts_with(entry, '.') AND entry NOT IN (SELECT identifier FROM targets))"""

PLAN = """plan AS (
  SELECT identifier, project_id, name, type, root_url, tag, status FROM stale
  UNION ALL
  SELECT entry, NULL::BIGINT, NULL, NULL, NULL, NULL, 'orphan' FROM orphans)"""

DOC_CTES = (MARKERS, TARGETS, PRIMARY, RELEASES, RANKED, LATEST, STALE, ORPHANS, PLAN)

# The same plan over the links that the night leaves in table l2.
DOC_CTES_AFTER = tuple(
    re.sub(r"\b(targets|primary_t|stale|orphans|plan)\b", r"\1_after", cte).replace("FROM repo_links", "FROM l2")
    for cte in (TARGETS, PRIMARY, STALE, ORPHANS, PLAN)
)

FIRST_RELEASE = f"""firsts AS (
  SELECT root_url, tag, min(tagged_at) AS released_at FROM repo_tags WHERE {RELEASE} GROUP BY root_url, tag)"""

OWNED_REPOS = """owned_repos AS (
  SELECT r.forge, r.repo_id, r.owner_id, h.path FROM forge_repos r JOIN hashed_paths h ON r.forge = 'hashed' AND h.repo_id = r.repo_id
  UNION SELECT r.forge, r.repo_id, r.owner_id, n.path FROM forge_repos r JOIN named_paths n ON r.forge = 'named' AND n.repo_id = r.repo_id),
accounts AS (SELECT 'hashed' AS forge, * FROM owner_hashed UNION ALL SELECT 'named', * FROM owner_named),
matches AS (SELECT 'hashed' AS forge, * FROM match_hashed UNION ALL SELECT 'named', * FROM match_named)"""

PERSONS = """accounts AS (
  SELECT 'tracker' AS system, id AS account_id FROM tracker_users UNION SELECT forge, user_id FROM forge_users),
held AS (
  SELECT 'tracker:' || u.id AS a, lower(e.address) AS email FROM tracker_users u JOIN email_addresses e ON e.user_id = u.id
  UNION SELECT forge || ':' || user_id, lower(email) FROM forge_users),
near AS (SELECT DISTINCT x.a, y.a AS b FROM held x JOIN held y ON x.email = y.email AND x.email <> ''),
reached AS (
  SELECT system || ':' || account_id AS a, system || ':' || account_id AS b FROM accounts
  UNION SELECT r.a, n.b FROM reached r JOIN near n ON n.a = r.b),
persons AS (
  SELECT system, account_id, min(b) AS person, count(DISTINCT b) AS n_accounts
  FROM accounts JOIN reached ON a = system || ':' || account_id GROUP BY system, account_id)"""

ORACLES: dict[str, str] = {
    "hashed_repo_paths": with_(HASHED_PATHS) + "SELECT repo_id, repo_name, path, type FROM hashed_paths",
    "named_repo_paths": with_(NAMED_PATHS) + "SELECT repo_id, repo_name, path, name, type FROM named_paths",
    "repo_owner_emails": """SELECT r.forge, r.repo_id, r.repo_name, r.owner_id, u.email
FROM forge_repos r JOIN forge_users u ON u.forge = r.forge AND u.user_id = r.owner_id""",
    "resolve_owner_accounts_hashed": with_(OWNER_HASHED) + "SELECT repo_id, user_id FROM owner_hashed",
    "resolve_owner_accounts_named": with_(OWNER_NAMED) + "SELECT repo_id, user_id FROM owner_named",
    "match_repo_projects_hashed": with_(MATCH_HASHED) + "SELECT repo_id, project_id FROM match_hashed",
    "match_repo_projects_named": with_(NAMED_PATHS, MATCH_NAMED) + "SELECT repo_id, project_id FROM match_named",
    "authorized_members": with_(AUTHORIZED) + "SELECT user_id, project_id FROM authorized",
    "link_candidates_hashed": with_(*HASHED_BASE_CTES) + "SELECT project_id, path, type FROM cands_hashed",
    "link_candidates_named": with_(*NAMED_BASE_CTES) + "SELECT project_id, path, type FROM cands_named",
    "links_by_vcs": """SELECT CASE WHEN type IN ('Git', 'Repository::Git') THEN 'Git' ELSE 'Mercurial' END AS vcs,
       id, project_id, url, root_url, type
FROM repo_links WHERE type IN ('Git', 'Repository::Git', 'Mercurial', 'Repository::Mercurial')""",
    "probe_repo_dirs": with_(DIRS, HASHED_PATHS, NAMED_PATHS, f"""probes AS (
  SELECT url AS path FROM repo_links WHERE url <> '' UNION SELECT root_url FROM repo_links WHERE root_url <> ''
  UNION SELECT url || '/.hg' FROM repo_links WHERE url <> '' UNION SELECT root_url || '/.hg' FROM repo_links WHERE root_url <> ''
  UNION SELECT path FROM hashed_paths WHERE path IS NOT NULL UNION SELECT path FROM named_paths WHERE path IS NOT NULL)""")
    + f"SELECT path, EXISTS (SELECT 1 FROM dirs WHERE d = {norm('path')}) AS exists FROM probes",
    "broken_git_links": with_(DIRS, broken("b", "repo_links", ("Git", "Repository::Git"), "")) + "SELECT id FROM b",
    "broken_hg_links": with_(DIRS, broken("b", "repo_links", ("Mercurial", "Repository::Mercurial"), "/.hg")) + "SELECT id FROM b",
    "mismatched_links_hashed": with_(HASHED_PATHS, mismatched("m", "repo_links", "hashed_paths", "repo_name")) + "SELECT id FROM m",
    "mismatched_links_named": with_(NAMED_PATHS, OWNER_NAMED, MATCH_NAMED, RESOLVABLE_NAMED, mismatched("m", "repo_links", "resolvable_named", "name"))
    + "SELECT id FROM m",
    "unlinked_candidates": with_(*HASHED_BASE_CTES, unlinked("u", "cands_hashed", "repo_links")) + "SELECT project_id, path, type FROM u",
    "resolve_link_conflicts": with_(*HASHED_BASE_CTES, unlinked("u", "cands_hashed", "repo_links"), greedy("g", "u"), recursive=True)
    + "SELECT project_id, path, type FROM g",
    "reconcile_hashed_forge": with_(DIRS, *HASHED_BASE_CTES, *changes_hashed("h_", "repo_links"), recursive=True) + "SELECT * FROM h_changes",
    "reconcile_named_forge": with_(DIRS, *NAMED_BASE_CTES, *changes_named("n_", "repo_links"), recursive=True) + "SELECT * FROM n_changes",
    "apply_link_changes_hashed": with_(DIRS, *HASHED_BASE_CTES, *changes_hashed("h_", "repo_links"), applied("l1", "repo_links", "h_changes"), recursive=True)
    + f"SELECT {SNAPSHOT_COLUMNS}, identifier, created_on FROM l1",
    "apply_link_changes_named": with_(DIRS, *NAMED_BASE_CTES, *changes_named("n_", "repo_links"), applied("l2", "repo_links", "n_changes"), recursive=True)
    + f"SELECT {SNAPSHOT_COLUMNS}, identifier, created_on FROM l2",
    "reconcile_both_forges": with_(
        DIRS, *HASHED_BASE_CTES, NAMED_PATHS, OWNER_NAMED, MATCH_NAMED, CANDS_NAMED, RESOLVABLE_NAMED,
        *changes_hashed("h_", "repo_links"), applied("l1", "repo_links", "h_changes"),
        *changes_named("n_", "l1"), applied("l2", "l1", "n_changes"), recursive=True,
    ) + f"SELECT {SNAPSHOT_COLUMNS}, identifier, created_on FROM l2",
    "nightly_run": with_(
        DIRS, *HASHED_BASE_CTES, NAMED_PATHS, OWNER_NAMED, MATCH_NAMED, CANDS_NAMED, RESOLVABLE_NAMED,
        *changes_hashed("h_", "repo_links"), applied("l1", "repo_links", "h_changes"),
        *changes_named("n_", "l1"), applied("l2", "l1", "n_changes"), *DOC_CTES, *DOC_CTES_AFTER, recursive=True,
    ) + """SELECT coalesce(a.identifier, b.identifier) AS identifier, a.project_id, a.root_url, a.tag, b.status AS status_before, a.status
FROM plan b FULL JOIN plan_after a ON a.identifier = b.identifier""",
    "restore_lost_links": with_(
        DIRS, HASHED_PATHS, NAMED_PATHS, OWNER_NAMED, MATCH_NAMED, RESOLVABLE_NAMED,
        broken("bg", "repo_links_prior", ("Git", "Repository::Git"), ""), broken("bh", "repo_links_prior", ("Mercurial", "Repository::Mercurial"), "/.hg"),
        mismatched("mh", "repo_links_prior", "hashed_paths", "repo_name"), mismatched("mn", "repo_links_prior", "resolvable_named", "name"),
    ) + """SELECT DISTINCT p.id AS link_id, p.project_id,
       CASE WHEN p.project_id IS NULL OR p.project_id NOT IN (SELECT id FROM projects) THEN 'no_project'
            WHEN EXISTS (SELECT 1 FROM repo_links l
              WHERE (p.url <> '' AND (lower(l.url) = lower(p.url) OR lower(l.root_url) = lower(p.url)))
                 OR (p.root_url <> '' AND (lower(l.url) = lower(p.root_url) OR lower(l.root_url) = lower(p.root_url)))) THEN 'linked_again'
            WHEN p.id IN (SELECT id FROM bg) OR p.id IN (SELECT id FROM bh) THEN 'broken'
            WHEN p.id IN (SELECT id FROM mh) OR p.id IN (SELECT id FROM mn) THEN 'mismatched'
            ELSE 'restored' END AS outcome
FROM repo_links_prior p WHERE p.id NOT IN (SELECT id FROM repo_links)""",
    "link_changes_since_last_night": with_(
        DIRS, *HASHED_BASE_CTES, NAMED_PATHS, OWNER_NAMED, MATCH_NAMED, CANDS_NAMED, RESOLVABLE_NAMED,
        *changes_hashed("h0_", "repo_links_prior"), *changes_hashed("h1_", "repo_links"),
        *changes_named("n0_", "repo_links_prior"), *changes_named("n1_", "repo_links"), recursive=True,
    ) + """SELECT 'hashed' AS forge, 'new' AS status, * FROM (SELECT * FROM h1_changes EXCEPT SELECT * FROM h0_changes)
UNION ALL SELECT 'hashed', 'settled', * FROM (SELECT * FROM h0_changes EXCEPT SELECT * FROM h1_changes)
UNION ALL SELECT 'named', 'new', * FROM (SELECT * FROM n1_changes EXCEPT SELECT * FROM n0_changes)
UNION ALL SELECT 'named', 'settled', * FROM (SELECT * FROM n0_changes EXCEPT SELECT * FROM n1_changes)""",
    "delete_links": with_(DIRS, broken("b", "repo_links", ("Git", "Repository::Git"), ""))
    + "SELECT * FROM repo_links WHERE id NOT IN (SELECT id FROM b)",
    "paths_linked_twice": f"""WITH p AS (
  SELECT id, project_id, {norm('lower(url)')} AS path FROM repo_links WHERE url <> ''
  UNION ALL SELECT id, project_id, {norm('lower(root_url)')} FROM repo_links WHERE root_url <> '')
SELECT path, count(DISTINCT project_id) AS n_projects, list_sort(list(DISTINCT project_id)) AS project_ids,
       list_sort(list(DISTINCT id)) AS link_ids
FROM p GROUP BY path HAVING count(DISTINCT project_id) >= 2""",
    "repos_without_links": with_(HASHED_PATHS, NAMED_PATHS, """repos AS (
  SELECT DISTINCT 'hashed' AS forge, repo_id, path FROM hashed_paths WHERE path IS NOT NULL
  UNION SELECT DISTINCT 'named', repo_id, path FROM named_paths WHERE path IS NOT NULL)""")
    + """SELECT forge, repo_id, path FROM repos r
WHERE NOT EXISTS (SELECT 1 FROM repo_links l WHERE lower(l.url) = lower(r.path) OR lower(l.root_url) = lower(r.path))""",
    "ambiguous_repo_names": with_(MATCH_HASHED) + """SELECT m.repo_id, any_value(r.repo_name) AS repo_name, count(DISTINCT m.project_id) AS n_projects,
       list_sort(list(DISTINCT m.project_id)) AS project_ids
FROM match_hashed m JOIN forge_repos r ON r.repo_id = m.repo_id AND r.forge = 'hashed'
GROUP BY m.repo_id HAVING count(DISTINCT m.project_id) >= 2""",
    "email_collisions": """SELECT lower(address) AS address, count(DISTINCT user_id) AS n_users, list_sort(list(DISTINCT user_id)) AS user_ids
FROM email_addresses WHERE is_default = 1 AND address IS NOT NULL
GROUP BY lower(address) HAVING count(DISTINCT user_id) >= 2""",
    "unmatched_forge_owners": """WITH owners AS (
  SELECT DISTINCT u.forge, u.user_id, u.email FROM forge_users u
  WHERE EXISTS (SELECT 1 FROM forge_repos r WHERE r.forge = u.forge AND r.owner_id = u.user_id))
SELECT o.forge, o.user_id, o.email,
       (SELECT count(DISTINCT r.repo_id) FROM forge_repos r WHERE r.forge = o.forge AND r.owner_id = o.user_id) AS n_repos,
       CASE WHEN o.email IS NULL THEN 'no_email'
            WHEN EXISTS (SELECT 1 FROM email_addresses e WHERE lower(e.address) = lower(o.email)) THEN 'non_default'
            ELSE 'unknown' END AS reason
FROM owners o
WHERE NOT EXISTS (SELECT 1 FROM email_addresses e JOIN tracker_users tu ON tu.id = e.user_id
                  WHERE e.is_default = 1 AND tu.type = 'User' AND lower(e.address) = lower(o.email))""",
    "unowned_linked_projects": with_(AUTHORIZED) + """SELECT p.id AS project_id, p.identifier, p.status,
       (SELECT count(DISTINCT l.id) FROM repo_links l WHERE l.project_id = p.id) AS n_links
FROM projects p
WHERE EXISTS (SELECT 1 FROM repo_links l WHERE l.project_id = p.id)
  AND NOT EXISTS (SELECT 1 FROM authorized a WHERE a.project_id = p.id)""",
    "link_health_by_project": with_(
        DIRS, HASHED_PATHS, NAMED_PATHS, OWNER_NAMED, MATCH_NAMED, RESOLVABLE_NAMED,
        broken("bg", "repo_links", ("Git", "Repository::Git"), ""),
        broken("bh", "repo_links", ("Mercurial", "Repository::Mercurial"), "/.hg"),
        mismatched("mh", "repo_links", "hashed_paths", "repo_name"),
        mismatched("mn", "repo_links", "resolvable_named", "name"),
        """flags AS (
  SELECT project_id, id,
         bool_or(id IN (SELECT id FROM bg) OR id IN (SELECT id FROM bh)) AS b,
         bool_or(id IN (SELECT id FROM mh) OR id IN (SELECT id FROM mn)) AS m,
         bool_or(type IS NULL OR type NOT IN ('Git', 'Repository::Git', 'Mercurial', 'Repository::Mercurial')) AS u
  FROM repo_links GROUP BY project_id, id)""",
    ) + """SELECT project_id, project_id IN (SELECT id FROM projects) AS known_project, count(*) AS n_links,
       count(*) FILTER (WHERE b) AS n_broken, count(*) FILTER (WHERE NOT b AND m) AS n_mismatched,
       count(*) FILTER (WHERE u) AS n_unchecked
FROM flags GROUP BY project_id""",
    "validate_repo_links": """SELECT id, project_id,
       CASE WHEN coalesce(url, '') = '' AND coalesce(root_url, '') = '' THEN 'no_path'
            WHEN project_id NOT IN (SELECT id FROM projects) THEN 'unknown_project'
            WHEN type IS NULL OR type NOT IN ('Git', 'Mercurial', 'Subversion', 'Filesystem', 'Bazaar', 'Cvs', 'Darcs',
                 'Repository::Git', 'Repository::Mercurial', 'Repository::Subversion', 'Repository::Filesystem',
                 'Repository::Bazaar', 'Repository::Cvs', 'Repository::Darcs') THEN 'unknown_type'
            WHEN (SELECT count(*) FROM repo_links l2 WHERE l2.id = l.id) > 1 THEN 'duplicate_id'
       END AS reason
FROM repo_links l""",
    "read_doc_markers": with_(MARKERS) + "SELECT entry, marker FROM markers",
    "doc_targets": with_(TARGETS) + "SELECT * FROM targets",
    "primary_doc_target": with_(TARGETS, PRIMARY) + "SELECT * FROM primary_t",
    "stale_docs": with_(*DOC_CTES) + "SELECT link_id, project_id, identifier, tag, marker, status FROM stale",
    "orphan_docs": with_(*DOC_CTES) + "SELECT entry FROM orphans",
    "plan_doc_builds": with_(*DOC_CTES) + "SELECT * FROM plan",
    "doc_status_summary": with_(*DOC_CTES) + "SELECT status, count(*) AS n FROM plan GROUP BY status",
    "artifact_names": with_(*DOC_CTES) + f"""SELECT identifier, work_name, name || '-' || tag AS title, work_name || '-' || tag || '.pdf' AS pdf_name,
       '<hr /><a href="' || work_name || '-' || tag || '.pdf' || '">' || work_name || '-' || tag || '.pdf' || '</a>' AS footer
FROM (SELECT *, CASE WHEN type IN ('Mercurial', 'Repository::Mercurial') THEN {short_name('root_url')} ELSE identifier END AS work_name
      FROM plan WHERE status = 'build')""",
    "stale_doc_lag": with_(*DOC_CTES) + f"""SELECT s.identifier, s.marker, s.tag,
       (SELECT count(*) FROM releases r WHERE r.root_url = s.root_url
          AND ({nat(stem('r.tag'))}, {nat('r.tag')}, r.tag) > ({nat(stem('s.marker'))}, {nat('s.marker')}, s.marker)) AS n_newer
FROM stale s WHERE s.status = 'build' AND s.marker IS NOT NULL""",
    "link_decision_log": with_(
        DIRS, *HASHED_BASE_CTES, NAMED_PATHS, OWNER_NAMED, MATCH_NAMED, CANDS_NAMED, RESOLVABLE_NAMED,
        *changes_hashed("h_", "repo_links"), *changes_named("n_", "repo_links"), *DOC_CTES, recursive=True,
    ) + """SELECT 'hashed' AS job, path AS subject, action AS decision, reason AS detail FROM h_changes
UNION ALL SELECT 'named', path, action, reason FROM n_changes
UNION ALL SELECT 'docs', identifier, status, tag FROM plan""",
    "visible_files": "SELECT DISTINCT identifier, rel_path FROM source_files WHERE NOT contains('/' || rel_path, '/.')",
    "choose_generator": """SELECT identifier, CASE WHEN bool_or(rel_path = 'valadoc_env') THEN 'valadoc' ELSE 'doxygen' END AS generator,
       bool_or(rel_path = 'Makefile') AS make_pdf
FROM source_files GROUP BY identifier""",
    "pick_readme": """SELECT identifier, min(rel_path) AS rel_path FROM source_files
WHERE NOT contains(rel_path, '/') AND lower(substr(rel_path, 1, 6)) = 'readme' GROUP BY identifier""",
    "reconcile_change_summary": with_(
        DIRS, *HASHED_BASE_CTES, NAMED_PATHS, OWNER_NAMED, MATCH_NAMED, CANDS_NAMED, RESOLVABLE_NAMED,
        *changes_hashed("h_", "repo_links"), *changes_named("n_", "repo_links"), recursive=True,
    ) + """SELECT job, action, reason, count(*) AS n_changes, count(DISTINCT project_id) AS n_projects
FROM (SELECT 'hashed' AS job, * FROM h_changes UNION ALL SELECT 'named', * FROM n_changes) GROUP BY ALL""",
    "orphan_store_usage": with_(*DOC_CTES) + f"""SELECT o.entry,
       (SELECT count(DISTINCT f.path) FROM fs_entries f WHERE f.kind = 'file'
          AND (f.path = '{DOC_ROOT}/' || o.entry OR starts_with(f.path, '{DOC_ROOT}/' || o.entry || '/'))) AS n_files,
       (SELECT coalesce(sum(size), 0) FROM (SELECT DISTINCT f.path, f.size FROM fs_entries f WHERE f.kind = 'file'
          AND (f.path = '{DOC_ROOT}/' || o.entry OR starts_with(f.path, '{DOC_ROOT}/' || o.entry || '/')))) AS n_bytes,
       (SELECT max(f.modified_at) FROM fs_entries f
          WHERE f.path = '{DOC_ROOT}/' || o.entry OR starts_with(f.path, '{DOC_ROOT}/' || o.entry || '/')) AS last_modified_at
FROM orphans o""",
    "insert_links": with_(*HASHED_BASE_CTES, unlinked("u", "cands_hashed", "repo_links"), greedy("g", "u"), recursive=True)
    + """SELECT * FROM repo_links
UNION ALL
SELECT (SELECT max(id) FROM repo_links) + project_id + 1, project_id, path, path, type, '', 1, NULL::VARCHAR, NULL::TIMESTAMP FROM g""",
    "commit_doc_markers": with_(*DOC_CTES) + """SELECT entry, marker FROM markers
WHERE marker IS NOT NULL AND entry NOT IN (SELECT entry FROM orphans)
  AND entry NOT IN (SELECT identifier FROM plan WHERE status = 'build')
UNION ALL
SELECT identifier, tag FROM plan WHERE status = 'build'""",
    "stream_latest_release": with_(RELEASES, RANKED, LATEST) + "SELECT root_url, tag FROM latest",
    "stream_daily_new_releases": with_(FIRST_RELEASE) + """SELECT CAST(released_at AS DATE) AS day, count(*) AS n_tags,
       count(DISTINCT root_url) AS n_repos FROM firsts GROUP BY 1""",
    "stream_build_queue": with_(*DOC_CTES) + "SELECT identifier, root_url, tag FROM plan WHERE status = 'build'",
    "load_tracker_snapshot": "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(DISTINCT {k}) AS n_ids, count(*) - count({k}) AS n_null_ids FROM {t}"
        for t, k in (("projects", "id"), ("tracker_users", "id"), ("email_addresses", "id"), ("members", "id"),
                     ("tracker_roles", "id"), ("enabled_modules", "id"), ("repo_links", "id"))
    ),
    "forge_mount_check": with_(
        DIRS, HASHED_PATHS,
        broken("bg", "repo_links", ("Git", "Repository::Git"), ""),
        broken("bh", "repo_links", ("Mercurial", "Repository::Mercurial"), "/.hg"),
        f"""bases AS (
  SELECT 'hashed' AS forge, '{HASHED_BASE}' AS base
  UNION ALL SELECT 'named', CASE WHEN count(*) = 1 THEN max(value) END FROM named_settings WHERE section = 'paths')""",
        f"""counted AS (
  SELECT b.forge, b.base,
         (SELECT count(DISTINCT r.repo_id) FROM forge_repos r WHERE r.forge = b.forge) AS n_repos,
         (SELECT count(DISTINCT r.repo_id) FROM forge_repos r JOIN dirs
            ON d = {norm("b.base || '/' || CASE b.forge WHEN 'hashed' THEN r.hashed_path || '.git' ELSE r.repo_name END")}
          WHERE r.forge = b.forge) AS n_present,
         (SELECT count(DISTINCT l.id) FROM repo_links l
          WHERE (l.id IN (SELECT id FROM bg) OR l.id IN (SELECT id FROM bh))
            AND (starts_with(l.url, b.base || '/') OR starts_with(l.root_url, b.base || '/'))) AS n_links_lost
  FROM bases b)""",
    ) + """SELECT forge, base AS base_path, n_repos, n_present, n_links_lost,
       CASE WHEN base IS NULL THEN 'no_base' WHEN n_repos > 0 AND n_present = 0 THEN 'unmounted' ELSE 'ok' END AS state
FROM counted""",
    "forge_owner_link_coverage": with_(
        DIRS, *HASHED_BASE_CTES, NAMED_PATHS, OWNER_NAMED, MATCH_NAMED, CANDS_NAMED, RESOLVABLE_NAMED,
        *changes_hashed("h_", "repo_links"), applied("l1", "repo_links", "h_changes"),
        *changes_named("n_", "l1"), applied("l2", "l1", "n_changes"), OWNED_REPOS, """judged AS (
  SELECT o.*,
         CASE WHEN EXISTS (SELECT 1 FROM l2 WHERE lower(l2.url) = lower(o.path) OR lower(l2.root_url) = lower(o.path)) THEN 'linked'
              WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.forge = o.forge AND a.repo_id = o.repo_id)
                OR NOT EXISTS (SELECT 1 FROM matches m WHERE m.forge = o.forge AND m.repo_id = o.repo_id) THEN 'unmatched'
              WHEN NOT EXISTS (SELECT 1 FROM accounts a JOIN matches m ON m.forge = a.forge AND m.repo_id = a.repo_id
                               JOIN authorized x ON x.user_id = a.user_id AND x.project_id = m.project_id
                               WHERE a.forge = o.forge AND a.repo_id = o.repo_id) THEN 'no_role'
              ELSE 'displaced' END AS outcome
  FROM (SELECT DISTINCT r.forge, r.repo_id, r.path, u.user_id, u.email FROM owned_repos r
        JOIN forge_users u ON u.forge = r.forge AND u.user_id = r.owner_id) o)""", recursive=True,
    ) + """SELECT forge, user_id, email, count(*) AS n_repos, count(*) FILTER (WHERE outcome = 'linked') AS n_linked,
       count(*) FILTER (WHERE outcome = 'no_role') AS n_no_role, count(*) FILTER (WHERE outcome = 'unmatched') AS n_unmatched,
       count(*) FILTER (WHERE outcome = 'displaced') AS n_displaced
FROM judged GROUP BY forge, user_id, email""",
    "link_churn_between_snapshots": """WITH moved AS (
  SELECT *, 1 AS gone FROM repo_links_prior WHERE id NOT IN (SELECT id FROM repo_links)
  UNION ALL SELECT *, 0 FROM repo_links WHERE id NOT IN (SELECT id FROM repo_links_prior))
SELECT project_id, CASE WHEN root_url <> '' THEN lower(root_url) WHEN url <> '' THEN lower(url) END AS path,
       CASE WHEN min(gone) = 1 THEN 'removed' WHEN max(gone) = 0 THEN 'added' ELSE 're-added' END AS change,
       coalesce(list_sort(list(DISTINCT id) FILTER (WHERE gone = 1)), []) AS removed_ids,
       coalesce(list_sort(list(DISTINCT id) FILTER (WHERE gone = 0)), []) AS added_ids
FROM moved GROUP BY ALL""",
    "links_without_authority": with_(AUTHORIZED, HASHED_PATHS, NAMED_PATHS, OWNER_HASHED, OWNER_NAMED, MATCH_HASHED, MATCH_NAMED, OWNED_REPOS, """held AS (
  SELECT DISTINCT l.id, l.project_id, a.user_id FROM repo_links l
  JOIN owned_repos r ON lower(r.path) = lower(l.url) OR lower(r.path) = lower(l.root_url)
  LEFT JOIN accounts a ON a.forge = r.forge AND a.repo_id = r.repo_id)""") + """SELECT DISTINCT id AS link_id, project_id,
       CASE WHEN EXISTS (SELECT 1 FROM held g WHERE g.id = h.id AND g.user_id IS NOT NULL) THEN 'no_role' ELSE 'no_account' END AS reason
FROM held h
WHERE NOT EXISTS (SELECT 1 FROM held g JOIN authorized x ON x.user_id = g.user_id AND x.project_id = g.project_id WHERE g.id = h.id)""",
    "moved_release_tags": with_(*DOC_CTES, f"""listings AS (
  SELECT DISTINCT root_url, tag, commit_id, listed_at FROM repo_tags WHERE {RELEASE})""", """ends AS (
  SELECT root_url, tag, count(DISTINCT commit_id) AS n_commits, arg_min(commit_id, (listed_at, commit_id)) AS first_commit,
         arg_max(commit_id, (listed_at, commit_id)) AS last_commit
  FROM listings GROUP BY root_url, tag HAVING count(DISTINCT commit_id) > 1)""", """moves AS (
  SELECT e.*, (SELECT min(l.listed_at) FROM listings l WHERE l.root_url = e.root_url AND l.tag = e.tag AND NOT EXISTS (
    SELECT 1 FROM listings o WHERE o.root_url = e.root_url AND o.tag = e.tag AND o.commit_id <> e.last_commit
      AND (o.listed_at > l.listed_at OR (o.listed_at = l.listed_at AND o.commit_id >= l.commit_id)))) AS moved_at
  FROM ends e)""") + f"""SELECT m.*, coalesce((SELECT list_sort(list(DISTINCT p.identifier)) FROM plan p JOIN fs_entries f
    ON f.path = '{DOC_ROOT}/' || p.identifier || '/tag' AND f.kind = 'file'
  WHERE p.status = 'up_to_date' AND p.root_url = m.root_url AND p.tag = m.tag AND f.modified_at < m.moved_at), []) AS outdated
FROM moves m""",
    "person_accounts": with_(PERSONS, recursive=True) + "SELECT * FROM persons",
    "single_person_projects": with_(AUTHORIZED, PERSONS, """keepers AS (
  SELECT DISTINCT a.project_id, a.user_id, p.person FROM authorized a JOIN tracker_users u ON u.id = a.user_id AND u.type = 'User' AND u.status = 1
  JOIN persons p ON p.system = 'tracker' AND p.account_id = u.id)""", recursive=True) + """SELECT p.id AS project_id, p.identifier, min(k.person) AS person, list_sort(list(DISTINCT k.user_id)) AS user_ids,
       (SELECT count(DISTINCT l.id) FROM repo_links l WHERE l.project_id = p.id) AS n_links
FROM projects p JOIN keepers k ON k.project_id = p.id GROUP BY p.id, p.identifier HAVING count(DISTINCT k.person) = 1""",
    "doc_blockers": with_(DIRS, *DOC_CTES) + f"""SELECT p.id AS project_id, p.identifier,
       CASE WHEN s.project_id IS NULL THEN 'no_link'
            WHEN s.type NOT IN ('Git', 'Repository::Git', 'Mercurial', 'Repository::Mercurial') THEN 'wrong_type'
            WHEN coalesce(s.root_url, '') = '' OR NOT EXISTS (SELECT 1 FROM dirs WHERE d =
              {norm("s.root_url || CASE WHEN s.type IN ('Mercurial', 'Repository::Mercurial') THEN '/.hg' ELSE '' END")}) THEN 'repository_missing'
            WHEN s.status = 'no_tag' THEN 'no_release'
            WHEN s.status = 'build' THEN 'build_due'
            WHEN NOT EXISTS (SELECT 1 FROM fs_entries f WHERE f.kind = 'file'
              AND f.path = '{DOC_ROOT}/' || p.identifier || '/html/index.html') THEN 'page_missing'
            ELSE 'published' END AS outcome
FROM projects p LEFT JOIN stale s ON s.project_id = p.id
WHERE p.id IN (SELECT project_id FROM enabled_modules WHERE name = 'redmine_embedded')""",
    "doc_build_backlog_age": with_(*DOC_CTES) + """SELECT p.identifier, p.project_id, p.tag, min(t.tagged_at) AS tagged_at,
       (epoch_us((SELECT max(listed_at) FROM repo_tags)) - epoch_us(min(t.tagged_at))) / 86400000000.0 AS age_days
FROM plan p JOIN repo_tags t ON t.root_url = p.root_url AND t.tag = p.tag WHERE p.status = 'build' GROUP BY ALL""",
    "doc_store_manifest": with_(*DOC_CTES, """shown AS (
  SELECT DISTINCT identifier, rel_path FROM source_files
  WHERE NOT contains('/' || rel_path, '/.') AND identifier IN (SELECT identifier FROM plan WHERE status = 'build'))""", """titles AS (
  SELECT identifier, regexp_replace(arg_min(rel_path, (len(string_split(rel_path, '/')), rel_path)), 'index\\.html$', '') AS folder FROM shown
  WHERE '/' || rel_path LIKE '%/index.html' GROUP BY identifier)""") + f"""SELECT '{DOC_ROOT}/' || s.identifier || '/html/' || substr(s.rel_path, length(t.folder) + 1) AS path, 'new' AS origin
FROM shown s JOIN titles t ON t.identifier = s.identifier AND starts_with(s.rel_path, t.folder)
UNION ALL SELECT '{DOC_ROOT}/' || identifier || '/tag', 'new' FROM titles
UNION ALL
SELECT DISTINCT f.path, 'kept' FROM fs_entries f
WHERE f.kind = 'file' AND starts_with(f.path, '{DOC_ROOT}/')
  AND NOT EXISTS (SELECT 1 FROM titles t WHERE f.path = '{DOC_ROOT}/' || t.identifier || '/tag'
                  OR starts_with(f.path, '{DOC_ROOT}/' || t.identifier || '/html/'))
  AND NOT EXISTS (SELECT 1 FROM orphans o WHERE f.path = '{DOC_ROOT}/' || o.entry OR starts_with(f.path, '{DOC_ROOT}/' || o.entry || '/'))""",
    "replay_nightly_doc_builds": with_(TARGETS, PRIMARY, RELEASES, RANKED, FIRST_RELEASE, """dated AS (
  SELECT f.root_url, CAST(f.released_at AS DATE) AS day, r.rank FROM firsts f JOIN ranked r ON r.root_url = f.root_url AND r.tag = f.tag)""", """best AS (
  SELECT DISTINCT d.root_url, d.day, (SELECT min(e.rank) FROM dated e WHERE e.root_url = d.root_url AND e.day <= d.day) AS now,
         (SELECT min(e.rank) FROM dated e WHERE e.root_url = d.root_url AND e.day < d.day) AS before
  FROM dated d WHERE d.root_url IN (SELECT root_url FROM primary_t))""") + """SELECT b.day, count(*) AS n_builds, count(*) FILTER (WHERE b.before IS NULL) AS n_first
FROM best b JOIN primary_t p ON p.root_url = b.root_url AND p.type IN ('Git', 'Repository::Git', 'Mercurial', 'Repository::Mercurial')
WHERE b.before IS NULL OR b.now < b.before GROUP BY b.day""",
    "candidate_blockers_hashed": with_(
        *HASHED_BASE_CTES, unlinked("u", "cands_hashed", "repo_links"), greedy("g", "u"), recursive=True,
    ) + """SELECT r.repo_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM forge_repos x JOIN forge_users fu ON fu.forge = x.forge AND fu.user_id = x.owner_id
                             WHERE x.forge = 'hashed' AND x.repo_id = r.repo_id) THEN 'no_owner'
            WHEN r.repo_id NOT IN (SELECT repo_id FROM owner_hashed) THEN 'no_account'
            WHEN r.repo_id NOT IN (SELECT repo_id FROM match_hashed) THEN 'no_project'
            WHEN NOT EXISTS (SELECT 1 FROM owner_hashed o JOIN match_hashed m ON m.repo_id = o.repo_id
                             JOIN authorized a ON a.user_id = o.user_id AND a.project_id = m.project_id
                             WHERE o.repo_id = r.repo_id) THEN 'no_role'
            WHEN NOT EXISTS (SELECT 1 FROM u JOIN hashed_paths h ON h.path = u.path WHERE h.repo_id = r.repo_id) THEN 'linked'
            WHEN NOT EXISTS (SELECT 1 FROM g JOIN hashed_paths h ON h.path = g.path WHERE h.repo_id = r.repo_id) THEN 'conflict'
            ELSE 'accepted' END AS outcome
FROM (SELECT DISTINCT repo_id FROM forge_repos WHERE forge = 'hashed') r""",
}
