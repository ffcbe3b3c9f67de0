"""Stages of the document pipeline, repeated text and embeddings on repeated rows, repeated and missing ids, and empty tables."""

import pytest

from tessera.llm import queries, repeated_text, similar_vectors

corpus_pipeline = pytest.importorskip("corpus_pipeline")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    queries.prepare(spark)
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("1", "the seven brown foxes of the northern hill were never seen again by anyone")], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts], COLUMNS)


TEXTS = [(1, "one two three four five"), (1, "one two three four five"), (1, "something else entirely, about other things"), (2, "One two three four five"),
         (None, "no id here but words"), (None, "no id here but words"), (None, "and another text without id"), (3, None), (4, ""), (5, "word " * 60_000)]


def test_near_copies_go_by_row(spark, tables):
    kept = corpus_pipeline.drop_near_copies(spark, documents(spark, TEXTS), tables).collect()
    assert sorted(((r.doc_id, (r.text or "")[:20]) for r in kept), key=repr) == sorted(
        [(1, "one two three four f"), (1, "something else entir"), (None, "no id here but words"), (None, "and another text wit"), (3, ""), (5, "word word word word ")], key=repr)


def test_every_stage_takes_odd_and_empty_tables(spark, tables):
    found = ["see the seven brown foxes of the northern hill were never seen again by anyone", "write to ann@example.org"]  # invented
    for rows in (TEXTS + [(8, found[0]), (None, found[1])], []):
        docs = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, tables)
            count = out.count()
            if name == "benchmark passages":
                assert count == max(0, len(rows) - 1)
            elif name in ("personal data", "token ids"):
                assert count == len(rows)
            if name != "token ids":
                assert out.columns == docs.columns
    masked = corpus_pipeline.mask_personal_data(spark, documents(spark, [(None, found[1])]), tables).first()
    assert "ann@" not in masked.text and masked.n_chars == len(masked.text)


def test_common_passages_and_many_copies(spark):
    passage = "This invented passage of more than fifty bytes stands in very many documents. "
    rows = [(k, f"{k} begins. {passage}{k} ends." if k % 3 else passage + "copied as a whole") for k in range(3000)] + [(9001, "short"), (9002, "short"), (None, passage)]
    first = {}
    for doc, text in rows:
        for p in range(len(text) - 49 if doc is not None else 0):
            first.setdefault(text[p:p + 50], doc)
    want = {}
    for doc, text in rows:
        gone = [False] * len(text)
        for p in range(len(text) - 49 if doc is not None else 0):
            if first[text[p:p + 50]] < doc:
                gone[p:p + 50] = [True] * 50
        want[doc] = "".join(c for c, g in zip(text, gone) if not g)
    got = repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == want and len(got) == len(rows)


def test_vectors_of_several_lengths_and_none(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.0, 0.0]), (5, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in similar_vectors.link_similar_vectors(frame).collect()) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5)]
    assert similar_vectors.link_similar_vectors(frame.limit(0)).count() == 0
