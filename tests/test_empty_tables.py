"""Jobs that write and read back tables give an empty result for empty inputs."""

import pytest

from postwave.plans import feeds, posts
from postwave.sources.tables import read_table
from postwave.sources.workspace import fresh_dir


@pytest.fixture(scope="module")
def empty(spark, sf):
    folder = fresh_dir(spark, "empty-tables")
    for name in ("post_messages", "rollup_snapshot", "feed_chunks", "poll_lines"):
        read_table(spark, sf, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    posts.rebuild_rollup_batch, feeds.incremental_replay_suppression,
    posts.coordinated_authors, posts.trending_words, posts.nowcast_buckets, posts.topic_field_profile,
    
])
def test_no_rows_in_no_rows_out(spark, empty, job):
    assert job(spark, empty).collect() == []
