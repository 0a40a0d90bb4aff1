import numpy as np

from citylake.llm.sharding import RowPermutation, shard_rows, write_shards


def test_permutation_is_one_to_one_and_invertible():
    for count in (1, 2, 5, 16, 17, 1000, 65_537):
        permutation = RowPermutation(count, seed=3)
        rows = np.arange(count)
        places = permutation.place(rows)
        assert sorted(places.tolist()) == rows.tolist()
        assert (permutation.row(places) == rows).all()


def test_shards_are_even_and_slots_gapless(docs):
    found = shard_rows(docs, 3).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == docs.count() and sizes.max() - sizes.min() <= 1
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    again = shard_rows(docs.repartition(5), 3).toPandas()
    key = ["doc_id", "shard", "slot"]
    assert sorted(map(tuple, again[key].values)) == sorted(map(tuple, found[key].values))


def test_shard_of_a_row_number_can_be_computed(spark):
    found = shard_rows(spark.range(100).withColumnRenamed("id", "doc_id"), 7, seed=5).toPandas().set_index("doc_id")
    places = RowPermutation(100, 5).place(np.arange(100))
    assert (found.loc[range(100), "shard"].to_numpy() == places % 7).all()
    assert (found.loc[range(100), "slot"].to_numpy() == places // 7).all()


def test_empty_table(no_docs):
    assert shard_rows(no_docs, 4).count() == 0


def test_written_shards_hold_every_row(spark, docs, tmp_path):
    write_shards(shard_rows(docs, 2), f"file://{tmp_path}/shards")
    read = spark.read.parquet(f"file://{tmp_path}/shards")
    assert read.count() == docs.count() and set(docs.columns) < set(read.columns)
