import corpus_pipeline


def test_stages_take_effect(spark, documents, tmp_path):
    english = [f"the cat and the dog of house number {i} were here with all {i * i} of the others" for i in range(40)]
    german = [f"der Hund und die Katze von Haus {i} waren hier mit allen {i * i} den anderen" for i in range(40)]
    rows = list(enumerate(english)) + [(100 + i, t) for i, t in enumerate(german)]
    df = documents(rows).selectExpr("doc_id", "text", "IF(doc_id < 100, 'en', 'de') AS lang", "source", "n_chars")
    odd = documents([(200, None), (201, ""), (202, "123 !!"), (203, english[0]),
                     (204, "write to made.up@example.com or the other address of the house")])  # invented address
    df.union(odd).write.parquet(f"{tmp_path}/documents.parquet")

    docs = df.union(odd)
    by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == df.columns + (corpus_pipeline.PLACE if name == "source_mixing" else [])
        by_stage[name] = {r.doc_id: r for r in docs.collect()}
    kept = by_stage["language_id"]
    assert set(kept) == {*range(40), *range(100, 140), 203, 204}
    assert kept[3].lang == "en" and kept[103].lang == "de"
    assert 203 not in by_stage["near_duplicates"] and 0 in by_stage["near_duplicates"]
    assert "[EMAIL]" in by_stage["personal_data"][204].text
    assert set(by_stage["source_mixing"]) == set(by_stage["personal_data"])

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(by_stage["source_mixing"])
    assert all(r.lossless for r in rows)


def test_corpus_keeps_the_mixture_order(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    monkeypatch.setattr(corpus_pipeline.mixing.mix, "__defaults__", (None, 200))
    docs = documents([(i, f"text {i} " * (1 + i % 7)) for i in range(400)]).selectExpr(
        "doc_id", "text", "lang", "IF(doc_id < 300, 'large', 'small') AS source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = corpus_pipeline.mixing.mix(docs, corpus_pipeline.mixing.tempered_weights(docs)).collect()
    want = [r.doc_id for r in sorted(want, key=lambda r: (r.mix.slot, r.mix.start))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")      # several files
    try:
        assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_labels_and_columns_of_any_name_survive(spark, documents):
    texts = [f"the cat and the dog number {i} were here with all of the others" for i in range(60)]
    docs = documents(enumerate(texts)).selectExpr(
        "*", "'kept' AS found", "'kept' AS mix", "'kept' AS t", "'kept' AS row", "'kept' AS size").selectExpr(
        "* EXCEPT (lang)", "CASE WHEN doc_id = 7 THEN 'xx' WHEN doc_id % 5 > 0 THEN 'en' END AS lang")
    columns = docs.columns
    docs = corpus_pipeline.known_language(spark, docs, "")
    assert {r.doc_id: r.lang for r in docs.collect()} == {i: "xx" if i == 7 else "en" for i in range(60)}
    docs = corpus_pipeline.mixed_sources(spark, docs, "")
    assert docs.columns == columns + corpus_pipeline.PLACE
    assert {tuple(r) for r in docs.select("found", "mix", "t", "row", "size").collect()} == {("kept",) * 5}
    assert corpus_pipeline.tokens(spark, docs, "").where("lossless").count() == 60


def test_unlabelled_documents_are_kept(spark, documents):
    docs = documents([(1, "a text"), (2, "ёлка"), (3, None), (4, "12 !"), (5, "")]).selectExpr(
        "doc_id", "text", "CAST(NULL AS string) AS lang", "source", "n_chars")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in kept) == [(1, "a text", None), (2, "ёлка", None)]
