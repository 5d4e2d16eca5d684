"""The stages of the corpus pipeline on documents of which many have no id."""

from collections import Counter

import corpus_pipeline
from linkrank.llm.mixing import mix_sources


def test_stages_keep_documents_without_an_id(spark, scratch):
    """The documents, one item and the labels are made up for the test."""
    texts = [" ".join(f"{w}{i}" for w in ("apples", "rivers", "clouds", "houses", "letters", "gardens", "winters")) for i in range(60)]
    docs = spark.createDataFrame(
        [(None if i % 3 == 0 else i, t, "ab"[i % 2]) for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, source string")
    spark.createDataFrame([(1, "a question that no document holds")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    expected = Counter({t: 1 for t in texts}) + Counter([texts[0]])
    for stage in (corpus_pipeline.drop_poor, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_text):
        assert Counter(r.text for r in stage(spark, docs, scratch).collect()) == expected, stage.__name__

    mixed = corpus_pipeline.mix(spark, docs, scratch).collect()
    sizes = Counter(r.source for r in mixed for _ in r.text.split())
    for r in mix_sources(docs).select("source", "target").distinct().collect():
        assert abs(sizes[r.source] - r.target) <= 7
    assert sum(r.doc_id is None for r in mixed) >= 20
    assert corpus_pipeline.shard(spark, docs, scratch).where("doc_id is null").count() == 21

    docs.where("doc_id is not null").write.parquet(f"{scratch}/documents.parquet")
    whole = corpus_pipeline.run(spark, scratch)
    assert {*docs.columns, "shard", "slot"} <= set(whole.columns)
    assert {r.text for r in whole.select("text").collect()} == {t for i, t in enumerate(texts) if i % 3}
