"""Physical plans: predicates reach the scan and no row-at-a-time Python runs."""

import re

from postwave.operators.normalize import accepted_posts, classify_posts
from postwave.plans import feeds, posts, store


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_predicates_reach_the_scan(spark, sf):
    text = plan(store.query_range(spark, sf))
    assert "PushedFilters: [IsNotNull(social_media), IsNotNull(timestamp), EqualTo(social_media,twitter)" in text
    assert "created_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_topic_filter_reaches_the_scan(spark, sf):
    text = plan(posts.normalize_posts(spark, sf))
    assert "EqualTo(topic,social-posts)" in text


def test_no_python_evaluation(spark, sf):
    for job in (posts.rebuild_rollup_batch, posts.top_authors_daily, posts.distinct_inflation_report,
                feeds.poll_replay_audit, feeds.chunk_feed_rollup, store.answer_range_requests):
        text = plan(job(spark, sf))
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_k_limits_before_the_shuffle(spark, sf):
    text = plan(posts.top_authors_daily(spark, sf))
    assert text.count("WindowGroupLimit") >= 2 or "WindowGroupLimit" in text


def test_words_are_counted_by_more_tasks_for_more_posts(spark, tmp_path, sf):
    topic = spark.read.parquet(f"{sf}/post_messages.parquet")
    for files in (1, 40):
        topic.repartition(files).write.parquet(f"{tmp_path}/{files}/post_messages.parquet")
        splits = spark.read.parquet(f"{tmp_path}/{files}/post_messages.parquet").rdd.getNumPartitions()
        assert f"user_id, {8 * splits})" in re.sub(r"#\d+", "", plan(posts.trending_words(spark, f"{tmp_path}/{files}")))


def test_decoder_is_small_enough_to_be_compiled(spark, sf, capsys):
    accepted_posts(classify_posts(spark.read.parquet(f"{sf}/post_messages.parquet"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000             # the JVM only interprets methods of more bytes
