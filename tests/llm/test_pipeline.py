"""The stages of the corpus pipeline on small documents with odd rows."""

import os
import random

import pytest

import corpus_pipeline


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)) + "."


def texts_of(docs):
    return sorted((r.doc_id is not None, r.doc_id, r.text) for r in docs.collect())


def test_rejected_documents_go_with_and_without_an_id(spark, documents):
    good, poor = prose(1), "word " * 80
    kept = corpus_pipeline.keep_good(spark, documents([(1, good), (2, poor), (None, prose(2)), (None, poor), (3, None)]), "")
    assert texts_of(kept) == texts_of(documents([(1, good), (None, prose(2))]))
    assert kept.columns == documents([]).columns


def unmoved_texts(spark, stage, docs, threshold):
    """The stage's joins that leave texts where they are, when tables above `threshold` bytes aren't copied to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, threshold)
    try:
        plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, usual)
    return plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")


def test_many_rejected_documents_dont_move_the_good_ones(spark, documents):
    docs = documents([(i, prose(i)) for i in range(20)] + [(i, f"too short {i}") for i in range(20, 3000)])
    assert unmoved_texts(spark, corpus_pipeline.keep_good, docs, 12000) == (1, 0)


def test_many_secrets_move_only_texts_that_have_some(spark, documents):
    # The tokens are made up for this test.
    docs = documents([(i, " ".join(f"token: {i:05}{j:05}" for j in range(40))) for i in range(300)] + [(i, prose(i)) for i in range(300, 320)])
    assert unmoved_texts(spark, corpus_pipeline.remove_secrets, docs, 12000) == (2, 1)


def test_one_row_of_each_group_stays(spark, documents):
    rows = [(4, prose(1)), (4, prose(1)), (7, prose(1)), (5, prose(2)), (None, prose(3)), (None, prose(3)), (6, prose(4)), (6, prose(4))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), "")
    assert texts_of(kept) == texts_of(documents([(4, prose(1)), (5, prose(2)), (None, prose(3)), (6, prose(4))]))


def test_different_texts_under_one_id_all_stay(spark, documents):
    rows = [(1, prose(1)), (1, prose(2)), (1, "word " * 80), (2, prose(3))]
    kept = corpus_pipeline.keep_one_of_each_group(spark, corpus_pipeline.keep_good(spark, documents(rows), ""), "")
    assert texts_of(kept) == texts_of(documents([(1, prose(1)), (1, prose(2)), (2, prose(3))]))


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda stage: stage[0])
def test_an_empty_table_stays_empty(spark, documents, stage):
    left = stage[1](spark, documents([]), "")
    assert left.columns == documents([]).columns and left.count() == 0


def test_secrets_are_removed_whole(spark, documents):
    # The key and the password are made up for this test.
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\nabcd+/0123\nEFGH==\n-----END RSA PRIVATE KEY-----"
    rows = [(1, f"a {key} b"), (None, "password: hunter2hunter2 c"), (2, "plain"), (3, None), (4, "-----BEGIN PRIVATE KEY----- cut off.")]
    clean = corpus_pipeline.remove_secrets(spark, documents(rows), "")
    assert texts_of(clean.fillna("", ["text"])) == [
        (False, None, "[removed] c"), (True, 1, "a [removed] b"), (True, 2, "plain"), (True, 3, ""), (True, 4, "[removed] cut off."),
    ]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_all_stages_in_a_row(spark, documents, tmp_path):
    rows = [(i, prose(i)) for i in range(20)] + [(20, prose(3)), (21, None), (None, "")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} <= set(range(20)) and packed.count() >= 19
