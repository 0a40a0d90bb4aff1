"""Each stage of the corpus pipeline on small tables with odd rows and columns of clashing names."""

import random

import pytest

import corpus_pipeline as pipeline
from citylake.session import new_state_dir

INSULTS = ("zorg", "blick", "fnarl")  # invented for the test


@pytest.fixture(scope="module")
def root(spark):
    """Labels for a corpus in which every third document holds an invented insult."""
    path = new_state_dir(spark, "pipeline-test")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [(i, " ".join([f"w{rng.randrange(500)}" for _ in range(80)] + [INSULTS[i // 3 % 3]] * (i % 3 == 0)), f"s{i % 2}", "old", 5, "mine") for i in range(300)]
    rows += [(1000, None, None, None, None, None), (1001, "", "s1", None, None, None), (None, "no id here at all", "s0", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, toxic string, severity int, secrets string")


def test_every_stage_takes_an_empty_table(spark, corpus, root):
    for name, stage in pipeline.STAGES:
        assert stage(spark, corpus.limit(0), root).count() == 0, name


def test_toxic_documents_go(spark, corpus, root):
    kept = pipeline.drop_toxic(spark, corpus, root)
    assert kept.columns == corpus.columns
    rows = kept.collect()
    assert {r["doc_id"] for r in rows} == {i for i in range(300) if i % 3} | {1000, 1001, None}
    assert {r["toxic"] for r in rows if r["doc_id"] == 1} == {"old"}


def test_one_near_duplicate_stays(spark, corpus, root):
    twice = corpus.union(corpus.limit(3)).union(corpus.where("doc_id = 5").selectExpr("doc_id + 2000", *[f"`{c}`" for c in corpus.columns[1:]]))
    kept = pipeline.drop_near_duplicates(spark, twice, root)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == corpus.columns and len(ids) == len(set(ids)) == 302  # the null and the empty text are alike
    assert 2005 not in ids and 1000 in ids and None in ids


def test_secrets_are_hidden_and_documents_stay(spark, corpus, root):
    # A made-up credential.
    told = corpus.selectExpr("doc_id", "concat(text, ' token=abcdefghijklmnop') as text", *[f"`{c}`" for c in corpus.columns[2:]])
    hidden = pipeline.hide_secrets(spark, told, root)
    assert hidden.columns == corpus.columns and hidden.count() == corpus.count()
    assert hidden.where("text not like '%[secret]'").count() == 0 and hidden.where("secrets = 'mine'").count() == 300


def test_mixing_repeats_or_leaves_out_whole_rows(spark, corpus, root):
    mixed = pipeline.mix(spark, corpus, root)
    assert mixed.columns == corpus.columns
    assert mixed.exceptAll(corpus.union(corpus).union(corpus)).count() == 0 and mixed.count() > 200


def test_packing_places_every_document(spark, corpus, root):
    packed = pipeline.pack_sequences(spark, corpus, root)
    assert packed.select("doc_id").distinct().count() == corpus.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048
