"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_identifiers_known_only_from_context_are_masked(spark):
    # Made-up addresses and a made-up account number; two rows share an id.
    texts = [f"Please reach user{i}@mail.com today" for i in range(9)] + ["Please reach ZX-4471 today", "Room 12 is free", None]
    docs = spark.createDataFrame([(min(i, 10), t, "en", "web", 0) for i, t in enumerate(texts)], SCHEMA)
    masked = corpus_pipeline.mask_personal(spark, docs, "")
    assert masked.columns == docs.columns
    found = sorted((r.doc_id, r.text or "", r.n_chars) for r in masked.collect())
    assert found[:9] == [(i, "Please reach [email] today", 26) for i in range(9)]
    assert found[9:] == [(9, "Please reach [identifier] today", 31), (10, "", None), (10, "Room 12 is free", 15)]


def test_documents_stay_when_none_is_labelled(spark):
    docs = spark.createDataFrame([(1, "Some words", None, "web", 10), (2, "12 !", None, "web", 4), (3, None, None, "web", 0), (4, "é", None, "web", 1)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_unidentified(spark, docs, "").collect()) == [1, 4]
