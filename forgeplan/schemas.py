"""Declared schemas of the tracker, forge, inventory and release-tree tables.

Every reader casts its input to these types, so a snapshot written by another tool
(flags as integers instead of booleans, narrower integers) reads the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ts = T.TimestampType()
_long = T.LongType()
_int = T.IntegerType()
_str = T.StringType()
_bool = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROJECTS = _schema(
    ("id", _long), ("name", _str), ("identifier", _str), ("status", _int), ("parent_id", _long),
    ("is_public", _bool), ("description", _str), ("created_on", _ts), ("updated_on", _ts),
)
TRACKER_USERS = _schema(
    ("id", _long), ("login", _str), ("type", _str), ("status", _int), ("admin", _bool),
    ("created_on", _ts), ("last_login_on", _ts),
)
EMAIL_ADDRESSES = _schema(
    ("id", _long), ("user_id", _long), ("address", _str), ("is_default", _int), ("notify", _bool),
    ("created_on", _ts),
)
MEMBERS = _schema(
    ("id", _long), ("user_id", _long), ("project_id", _long), ("role_ids", T.ArrayType(_long)),
    ("mail_notification", _bool), ("created_on", _ts),
)
TRACKER_ROLES = _schema(
    ("id", _long), ("name", _str), ("position", _int), ("builtin", _int), ("assignable", _bool),
)
ENABLED_MODULES = _schema(("id", _long), ("project_id", _long), ("name", _str))
REPO_LINKS = _schema(
    ("id", _long), ("project_id", _long), ("url", _str), ("root_url", _str), ("type", _str),
    ("path_encoding", _str), ("is_default", _int), ("identifier", _str), ("created_on", _ts),
)
NAMED_SETTINGS = _schema(("id", _long), ("section", _str), ("name", _str), ("value", _str))
FORGE_REPOS = _schema(
    ("forge", _str), ("repo_id", _long), ("repo_name", _str), ("hashed_path", _str),
    ("repo_type", _str), ("owner_id", _long), ("description", _str), ("created_at", _ts),
)
FORGE_USERS = _schema(
    ("forge", _str), ("user_id", _long), ("email", _str), ("username", _str), ("created_at", _ts),
)
FS_ENTRIES = _schema(
    ("path", _str), ("kind", _str), ("size", _long), ("modified_at", _ts), ("text", _str),
)
REPO_TAGS = _schema(
    ("root_url", _str), ("tag", _str), ("commit_id", _str), ("tagged_at", _ts), ("listed_at", _ts),
)
SOURCE_FILES = _schema(
    ("identifier", _str), ("tag", _str), ("rel_path", _str), ("size", _long), ("content", T.BinaryType()),
)

TABLES: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "tracker_users": TRACKER_USERS,
    "email_addresses": EMAIL_ADDRESSES,
    "members": MEMBERS,
    "tracker_roles": TRACKER_ROLES,
    "enabled_modules": ENABLED_MODULES,
    "repo_links": REPO_LINKS,
    "repo_links_prior": REPO_LINKS,
    "named_settings": NAMED_SETTINGS,
    "forge_repos": FORGE_REPOS,
    "forge_users": FORGE_USERS,
    "fs_entries": FS_ENTRIES,
    "repo_tags": REPO_TAGS,
    "source_files": SOURCE_FILES,
}

TRACKER_TABLES = (
    "projects", "tracker_users", "email_addresses", "members", "tracker_roles", "enabled_modules", "repo_links",
)

# Change set of a reconciliation and plan of a documentation refresh.
CHANGES = _schema(
    ("action", _str), ("reason", _str), ("link_id", _long), ("project_id", _long), ("path", _str), ("type", _str),
)
