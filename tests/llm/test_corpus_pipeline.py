"""The corpus pipeline over planted documents: what each stage drops, changes and keeps."""

from __future__ import annotations

import corpus_pipeline
from salesmart.llm.tables import read_corpus

ITEM = "how many boats leave the harbour in the evening if half of them stay at the pier all day"
# Texts made up for the test, with invented personal data.
SENTENCES = [f"on day {i} the {a} {b} went to the {c} and came back with {d} before the evening"
             for i, (a, b, c, d) in enumerate(zip(
                 "old young tall small quiet loud happy tired clever brave".split(),
                 "baker sailor teacher farmer painter doctor driver singer writer miller".split(),
                 "market harbour school field forest river station church library bridge".split(),
                 "bread fish books corn wood water tickets candles letters stones".split()))]


def test_stages_take_effect(spark, tmp_path):
    rows = [(i, ". ".join(SENTENCES[i:i + 2]), "en") for i in range(0, 10, 2)]
    rows += [(20, rows[0][1], "en"), (21, "12 34 !!", None), (22, None, None), (23, f"we ask {ITEM} and no one knows", "en"),
             (24, "write to ann.made-up@example.org about the boat that lies in the harbour", "en"),
             (24, "write to ann.made-up@example.org about the boat that lies in the harbour", "en")]
    docs = spark.createDataFrame([(*r, "web", 1, "x") for r in rows],
                                 "doc_id long, text string, lang string, source string, turn int, _spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert kept.count() == len(texts)
    assert set(texts) == {0, 2, 4, 6, 8, 24}
    assert texts[24] == "write to [EMAIL] about the boat that lies in the harbour"
    assert all(texts[i] == t for i, t, _ in rows[:5])

    written = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in written} == set(texts.items())
    assert read_corpus(spark, str(tmp_path), "documents", "doc_id").count() == len(rows)
