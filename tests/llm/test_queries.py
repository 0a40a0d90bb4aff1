"""Digests that the document jobs derive from their operators' results, recomputed in plain Python."""

import hashlib
import zlib

from citylake.llm import queries
from citylake.session import new_state_dir


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_word_run_digests(spark):
    rows = [(1, "a b a b a b a b c c c c c c c"), (2, "no run here"), (3, None), (4, "é é é é é é  x  x x x x x y")]
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.word_run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (2, 8, 7, 1, 7000, sha("0,8,2\n8,7,1\n"), sha("a b c"))
    assert got[2] == (0, None, None, None, None, sha(""), sha("no run here"))
    assert got[3] == (0, None, None, None, None, sha(""), sha(""))
    assert got[4] == (2, 0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("é x y"))


def written(spark, rows, schema="doc_id long, text string, source string"):
    root = new_state_dir(spark, "query-test")
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
    return root


def test_repeated_lines(spark):
    root = written(spark, [(2, "The same line here\nown", None), (1, " the same LINE here ", None), (3, None, None), (4, "The same line here", None)])
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_lines(spark, root).collect()}
    assert got == {1: (1, 0, sha(" the same LINE here ")), 2: (2, 1, sha("own")), 3: (1, 0, sha("")), 4: (1, 1, sha(""))}


def test_source_mix_takes_whole_repeats(spark):
    rows = [(i, "w " * (i % 7 + 1), ["a", "b", None][i % 3]) for i in range(90)]
    got = queries.source_mix(spark, written(spark, rows)).collect()
    sizes = {i: i % 7 + 1 for i in range(90)}
    assert {r["doc_id"]: r["size"] for r in got} == sizes
    assert all(r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"] for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if ["a", "b", None][r["doc_id"] % 3] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 7


def test_shards_carry_size_and_checksum(spark):
    rows = [(i, text, None) for i, text in enumerate(["", None, "été", "x" * 99] * 8)]
    got = queries.shuffled_shards(spark, written(spark, rows), shards=4).collect()
    for r in got:
        text = (rows[r["doc_id"]][1] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    assert sorted((r["shard"], r["slot"]) for r in got) == [(s, k) for s in range(4) for k in range(8)]


def test_secret_digest(spark):
    # A made-up credential.
    rows = [(1, "key: token=abcdefghijklmnop, and 0123456789abcdef0", None), (2, None, None)]
    got = {r["doc_id"]: r for r in queries.secret_spans(spark, written(spark, rows)).collect()}
    assert (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"]) == (1, 0, 1)
    assert got[1]["base_sha256"] == sha("assign:5:27,hex:33:50")
    assert got[2]["base_sha256"] == sha("") and got[2]["spans"] == ""
