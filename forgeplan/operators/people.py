"""Accounts of one person across the tracker and the forges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgeplan.operators.components import components

TRACKER = "tracker"


def account_name(system, account_id) -> F.Column:
    return F.concat(system, F.lit(":"), account_id.cast("string"))


def person_accounts(tracker_users: DataFrame, email_addresses: DataFrame, forge_users: DataFrame) -> DataFrame:
    """(system, account_id, person, n_accounts) of every account.

    Accounts that share an e-mail, ignoring letter case, belong to one person, directly or
    through other accounts. ``person`` is the smallest 'system:id' of the person's accounts.
    NULL and empty e-mails connect nothing. Each account is linked to the smallest account of
    each of its e-mails, so a shared mailbox gives one link per account, not all pairs.
    """
    tracker = tracker_users.select(F.lit(TRACKER).alias("system"), F.col("id").alias("account_id"))
    accounts = tracker.unionByName(forge_users.select(F.col("forge").alias("system"), F.col("user_id").alias("account_id"))).distinct()
    accounts = accounts.withColumn("account", account_name(F.col("system"), F.col("account_id")))
    held = email_addresses.join(tracker_users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select(
        account_name(F.lit(TRACKER), F.col("user_id")).alias("a"), F.lower("address").alias("email")
    ).unionByName(forge_users.select(account_name(F.col("forge"), F.col("user_id")).alias("a"), F.lower("email").alias("email")))
    held = held.filter(F.col("email") != "")
    first = held.groupBy("email").agg(F.min("a").alias("b"))
    roots = components(held.join(first, "email").select("a", "b"))
    people = accounts.join(roots, F.col("account") == F.col("id"), "left").select(
        "system", "account_id", F.coalesce("root", "account").alias("person")
    )
    sizes = people.groupBy("person").agg(F.count(F.lit(1)).alias("n_accounts"))
    return people.join(sizes, "person").select("system", "account_id", "person", "n_accounts")


def single_person_projects(projects: DataFrame, links: DataFrame, tracker_users: DataFrame, authorized: DataFrame, persons: DataFrame) -> DataFrame:
    """Projects whose keepers all are accounts of one person, with the keepers' ids and the number of links.

    A keeper is an active user account with an allowed role in the project. Persons are compared
    by their smallest and greatest name first, so that ids are gathered only for the projects found.
    """
    active = tracker_users.filter("type = 'User' AND status = 1").select(F.col("id").alias("user_id"))
    named = persons.filter(F.col("system") == TRACKER).select(F.col("account_id").alias("user_id"), "person")
    keepers = authorized.join(active, "user_id", "left_semi").join(named, "user_id")
    alone = keepers.groupBy("project_id").agg(F.min("person").alias("person"), F.max("person").alias("_last")).filter("person = _last").drop("_last")
    ids = keepers.join(alone, ["project_id", "person"]).groupBy("project_id", "person").agg(F.array_sort(F.collect_set("user_id")).alias("user_ids"))
    held = links.groupBy("project_id").agg(F.countDistinct("id").alias("n_links"))
    found = projects.select(F.col("id").alias("project_id"), "identifier").distinct().join(ids, "project_id")
    return found.join(held, "project_id", "left").select(
        "project_id", "identifier", "person", "user_ids", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")
    )
