"""Tracker memberships and roles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Role names that may receive repository links, as configured for the reconciliation
# jobs; matched ignoring letter case.
ALLOWED_ROLES = ("Ответственный", "Менеджер", "Major", "Manager", "Responsible")


def allowed_role_ids(tracker_roles: DataFrame, allowed: Iterable[str] = ALLOWED_ROLES) -> DataFrame:
    keys = sorted({name.lower() for name in allowed})
    return tracker_roles.filter(F.lower("name").isin(keys)).select(F.col("id").alias("role_id"))


def authorized_members(members: DataFrame, tracker_roles: DataFrame, allowed: Iterable[str] = ALLOWED_ROLES) -> DataFrame:
    """Distinct (user_id, project_id) of memberships holding at least one allowed role.

    Role lists are exploded (an empty list gives no row) and semi-joined with the
    allowed role ids; the role table is tiny, so Spark broadcasts it by size.
    """
    held = members.select("user_id", "project_id", F.explode(F.array_distinct("role_ids")).alias("role_id"))
    return held.join(allowed_role_ids(tracker_roles, allowed), "role_id", "left_semi").select("user_id", "project_id").distinct()


def with_role_ids(memberships: DataFrame, assignments: DataFrame) -> DataFrame:
    """(id, user_id, project_id, role_ids) of each membership, from a tracker that keeps role
    assignments (member_id, role_id) in a table of their own.

    ``role_ids`` holds the distinct ids in ascending order, and is empty without assignments.
    """
    held = assignments.groupBy(F.col("member_id").alias("id")).agg(F.array_sort(F.collect_set("role_id")).alias("role_ids"))
    return memberships.select("id", "user_id", "project_id").distinct().join(held, "id", "left").select(
        "id", "user_id", "project_id", F.coalesce("role_ids", F.array().cast("array<bigint>")).alias("role_ids")
    )
