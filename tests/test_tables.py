"""The typed reader: declared types, and zone-less timestamps read as UTC in any session zone."""

import datetime as dt

from pyspark.sql import functions as F

from forgeplan.schemas import REPO_TAGS
from forgeplan.sources.tables import conform


def test_zone_less_timestamps_are_utc_instants(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        raw = spark.sql(
            "SELECT 'r' AS root_url, '1.0.0' AS tag, 'c' AS commit_id, "
            "timestamp_ntz'2021-11-07 06:30:00.123456' AS tagged_at, timestamp_ntz'2021-03-14 07:05:59.999999' AS listed_at"
        )
        typed = conform(raw, REPO_TAGS)
        assert [(f.name, f.dataType) for f in typed.schema] == [(f.name, f.dataType) for f in REPO_TAGS]
        got = typed.select(F.unix_micros("tagged_at"), F.unix_micros("listed_at")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    want = [int((dt.datetime(2021, 11, 7, 6, 30, 0, 123456) - epoch) / dt.timedelta(microseconds=1)),
            int((dt.datetime(2021, 3, 14, 7, 5, 59, 999999) - epoch) / dt.timedelta(microseconds=1))]
    assert list(got) == want


def test_flags_stored_as_integers_read_as_declared(spark):
    from forgeplan.schemas import PROJECTS

    raw = spark.sql(
        "SELECT 1L AS id, 'n' AS name, 'i' AS identifier, 1 AS status, CAST(NULL AS BIGINT) AS parent_id, "
        "1 AS is_public, CAST(NULL AS STRING) AS description, timestamp'2020-01-01 00:00:00' AS created_on, "
        "timestamp'2020-01-01 00:00:00' AS updated_on"
    )
    typed = conform(raw, PROJECTS)
    assert [(f.name, f.dataType) for f in typed.schema] == [(f.name, f.dataType) for f in PROJECTS]
    assert typed.first().is_public is True
