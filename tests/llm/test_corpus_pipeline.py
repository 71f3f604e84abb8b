"""Stages of the corpus pipeline on a few made-up documents."""

import corpus_pipeline


def test_a_text_with_many_copies_stays_once(spark):
    copied = "\n".join(f"Line {i} of a text about rivers, towns and their bridges" for i in range(8))
    rows = [(i, copied) for i in range(12)] + [(50 + i, f"Only document {i} says this\nShared footer") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lined = corpus_pipeline.without_shared_lines(spark, docs, "").checkpoint()
    left = [r.text for r in corpus_pipeline.one_of_each_group(spark, lined, "").collect()]
    assert left.count(copied) == 1
    assert sum("Shared footer" in text for text in left) == 1


def test_mixing_repeats_rare_documents(spark):
    rows = [(i, "word " * 50, "en", "large") for i in range(400)] + [(900, "one rare note", "en", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == docs.columns
    ids = [r.doc_id for r in mixed.collect()]
    assert ids.count(900) > 5 and len(set(ids)) > 350


def test_columns_of_documents_pass_through_whatever_their_names(spark):
    names = ["_id", "_key", "_drop", "id", "copies", "tokens", "weight", "kept", "component_id", "n_lines", "key"]
    rows = [(i, f"Only document {i} says this and little else\nShared footer", "en", "web", *[f"{n}{i}" for n in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {' string, '.join(names)} string")
    for stage in (corpus_pipeline.without_shared_lines, corpus_pipeline.one_of_each_group, corpus_pipeline.mixed):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        found = out.collect()
        assert found and all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)
