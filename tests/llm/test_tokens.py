import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from citylake.llm import encoding
from citylake.llm.encoding import TextEncoder
from citylake.llm.packing import encode_pieces, pack, plan_bins
from citylake.llm.token_files import SequenceFile, read_documents, write_token_files

ODD = [
    "a  b", "", " x", "x ", "\n\na b\n", "a\tb", "a \n b", "don't 's x.", "a  b", "word.\nNext, one", "  ", None,
    "12 3.4,5!?", "ΑΣ. ΣΑΣ", "x\n", " a", "..., a..b c!d", "é́ ́x",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_equals_whole_texts(tokenizers, name):
    plain = Tokenizer.from_file(f"{tokenizers}/{name}")
    encoder = TextEncoder(f"{tokenizers}/{name}")
    for _ in range(2):
        ids, sizes = encoder.encode(pa.array(ODD, pa.string()))
        own = np.split(ids, np.cumsum(sizes)[:-1])
        assert [o.tolist() for o in own] == [plain.encode(t or "", add_special_tokens=False).ids for t in ODD]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_letter_before_punctuation(tokenizers, name):
    """Some letters turn into a letter and a mark, which joins the punctuation behind it."""
    letters = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c))[0] in "LN"]
    texts = [" ".join(f"a{c}, {c}." for c in letters[k : k + 20]) for k in range(0, len(letters), 20)]
    ids, sizes = TextEncoder(f"{tokenizers}/{name}").encode(pa.array(texts))
    whole = [e.ids for e in Tokenizer.from_file(f"{tokenizers}/{name}").encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == list(map(len, whole))
    assert ids.tolist() == [i for own in whole for i in own]


def test_often_used_words_survive_a_full_cache(tokenizers, monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_WORDS", 200)
    path = f"{tokenizers}/byte_bpe_50k.json"
    encoder, plain = TextEncoder(path), Tokenizer.from_file(path)
    for k in range(30):
        texts = [f"the river and the mill {k * 50 + i}x" for i in range(50)]
        ids, _ = encoder.encode(pa.array(texts))
        assert ids.tolist() == [i for t in texts for i in plain.encode(t, add_special_tokens=False).ids]
    assert len(encoder.words) < 300 and {" the", " river", " and", " mill"} <= set(encoder.words.to_pylist())


def expected(docs, path, end_id):
    plain = Tokenizer.from_file(path)
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: r["doc_id"])
    return [(r["doc_id"], np.array([*plain.encode(r["text"] or "", add_special_tokens=False).ids, end_id], "<u4")) for r in rows]


def test_token_files_round_trip(docs, tokenizers, tmp_path):
    path = f"{tokenizers}/word_bpe_49k.json"
    files = write_token_files(docs, f"file://{tmp_path}/tokens", path, end_id=1, length=64)
    found = sorted(map(tuple, read_documents(files).collect()), key=lambda r: r[1])
    start, wanted = 0, []
    for doc_id, ids in expected(docs, path, 1):
        wanted.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert found == wanted


def test_rows_of_one_id_keep_their_order(spark, tokenizers, tmp_path):
    rows = [(7, f"text number {i}") for i in range(40)] + [(None, f"nameless {i}") for i in range(40)]
    runs = []
    for parts in (1, 5):
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts, "text")
        files = write_token_files(table, f"file://{tmp_path}/ties{parts}", f"{tokenizers}/word_bpe_49k.json", end_id=1, length=16)
        runs.append(sorted(map(str, read_documents(files).collect())))
    assert runs[0] == runs[1] and len(runs[0]) == 80


def test_any_sequence_can_be_read(docs, tokenizers, tmp_path):
    path = f"{tokenizers}/word_bpe_49k.json"
    one = docs.where("doc_id = 7").coalesce(1)
    file = write_token_files(one, f"file://{tmp_path}/one", path, end_id=1, length=50).first()["file"]
    ids = expected(one, path, 1)[0][1]
    reader = SequenceFile(file)
    for i in (0, 3, 300, len(ids) // 50):
        part, mask = reader.sequence(i)
        assert len(part) == 50 and part[: mask.true_count].tolist() == ids[50 * i : 50 * i + 50].tolist()


def test_no_documents_give_no_files(no_docs, tokenizers, tmp_path):
    files = write_token_files(no_docs, f"file://{tmp_path}/none", f"{tokenizers}/word_bpe_49k.json", end_id=1)
    assert files.count() == 0 and read_documents(files).count() == 0


def test_the_pair_replaces_the_shortest_document():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = [1, 1, 2]  # greedily 6 + 3; 2 + 2 fill the gap of 4 without the 3
    assert plan_bins(counts, 10)[0] == (1, {6: 1, 2: 2})


def test_every_piece_has_a_place_of_its_own(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 5000)
    seen, rows = {}, []
    for i, length in enumerate(lengths.tolist()):
        key = (i * 7 // len(lengths), length)
        rows.append((i, length, key[0], seen.get(key, 0)))
        seen[key] = seen.get(key, 0) + 1
    pieces = spark.createDataFrame(rows, "doc_id long, length long, part int, rank long")
    filled = {}
    found = pack(pieces, 100).orderBy("sequence_id", "offset").collect()
    for row in found:
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert sorted(r["doc_id"] for r in found) == list(range(5000))
    assert max(filled.values()) <= 100 and len(filled) <= lengths.sum() / 100 * 1.01 + 1


def test_pieces_cover_their_documents(spark, docs, tokenizers, tmp_path):
    path = f"{tokenizers}/byte_bpe_50k.json"
    encode_pieces(docs, path, end_id=0, capacity=256).write.parquet(f"file://{tmp_path}/pieces")
    found = pack(spark.read.parquet(f"file://{tmp_path}/pieces"), 256).toPandas()
    wanted = dict(expected(docs, path, 0))
    for doc_id, own in found.drop_duplicates(["doc_id", "piece"]).sort_values("piece").groupby("doc_id"):
        assert b"".join(own["ids"].map(bytes)) == wanted[doc_id].tobytes()
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and (own["length"].iloc[1:] == 256).all()
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 256


def test_nothing_to_pack(no_docs, tokenizers):
    assert pack(encode_pieces(no_docs, f"{tokenizers}/byte_bpe_50k.json", end_id=0)).count() == 0
