import corpus_pipeline


def test_each_stage_keeps_clean_documents(spark, tmp_path):
    # Made-up texts: "vile" stands for an insult.
    def words(kind, count=40):
        return " ".join(f"{kind}{i}" for i in range(count))

    rows = [(i, words(f"k{i}x") + (" vile" if i % 4 == 0 else ""), "en", f"s{i % 3}", 9) for i in range(200)]
    rows += [(300, words("k1x") + " more", "en", "s0", 9), (301, words("new") + " " + words("k2x", 30), "en", "s0", 9),
             (302, words("leak") + " " + words("test", 12), "en", "s1", 9), (303, None, None, None, None), (304, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words("test", 12))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = {i for i in range(200) if i % 4}
    assert set(left["toxicity"]) == clean | {300, 301, 302, 303, 304}
    assert set(left["near duplicates"]) == set(left["toxicity"]) - {300}
    assert "k2x9" not in left["repeated strings"][301] and "new9" in left["repeated strings"][301]
    assert set(left["benchmark passages"]) == set(left["near duplicates"]) - {302}
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in mixed.collect()} <= set(left["benchmark passages"])


def test_short_benchmark_items_reject_only_their_like(spark, tmp_path):
    passage = " ".join(f"test{i}" for i in range(12))
    spark.createDataFrame([(1, "yes"), (2, "the capital of France"), (3, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["Oh yes, a clean text.", "Yes!", "So the capital of France", "We saw the capital of France in spring", f"a b c {passage} d", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == {0, 3, 5}
