"""Results do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.plans import posts, store


def canon(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", [
    posts.normalize_posts, posts.platform_daily_activity, posts.rollup_hourly_exact,
    posts.top_authors_daily, store.export_series, store.export_request_answers, store.query_range,
])
def test_same_result_in_any_session_zone(spark, sf, job):
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(canon(job(spark, sf)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
