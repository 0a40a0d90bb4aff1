import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citylake.llm.class_ngrams import BLOCK, _encode_blocks, _seed_classes, exchange_classes, is_held_out, pack_counts, score_documents, transition_logs, unpack_counts
from citylake.llm.importance_quality import BUCKETS, PRIOR, duplicate_lines, fit_quality, fit_weights, rate_documents, repeated_words
from citylake.llm.phrase_fingerprints import fingerprint_with_edits, likeness, sketches
from citylake.llm.text import split_words
from citylake.llm.toxic_severity import SeverityModel, fit_ordinal, fit_severity, grade_toxicity, text_features


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")


def test_shared_passages_share_phrases_at_any_offset():
    rng = np.random.default_rng(0)
    make = lambda n: "".join(rng.choice(list("abcdefg hij"), n))
    passage = make(4000)
    texts = [passage, "xy" + passage, make(1000) + passage + make(900), make(4000), passage, "", "q"]
    found = sketches(pa.array(texts))
    assert likeness(found[0], found[1]) > 0.9 and likeness(found[0], found[2]) > 0.5 and likeness(found[0], found[3]) < 0.05
    assert (found[0] == found[4]).all() and len(found[5]) == 0 and len(found[6]) == 1
    assert all((sketches(pa.array([t]))[0] == own).all() for t, own in zip(texts, found))


def test_edits_take_from_the_next_document(docs, no_docs):
    found = {r["doc_id"]: r for r in fingerprint_with_edits(docs).collect()}
    rows = sorted(docs.collect(), key=lambda r: -r["doc_id"])
    for row, after in zip(rows, [*rows[1:], rows[0]]):
        text, half = row["text"] or "", len(row["text"] or "") // 2
        edited = text[: len(text) - half] + (after["text"] or "")[:half]
        if row["doc_id"] != 10:
            assert found[row["doc_id"]]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprint_with_edits(docs).count() == docs.count() and fingerprint_with_edits(no_docs).count() == 0


def test_repeats_are_counted_as_by_hand():
    texts = ["a b c d a b c", "a b a b a b", "a b", "", "x x x x", "a b c a b d"]
    for text, n in zip(texts, repeated_words(split_words(pa.array(texts)))):
        own = words(text)
        windows = Counter(zip(own, own[1:], own[2:]))
        covered = {i + k for i, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for k in range(3)}
        assert n == len(covered)
    assert duplicate_lines("a\n\na\n \n b\na") == 2


def test_quality_separates_labelled_documents(spark, data_dir, docs, no_docs):
    corpus, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_quality(corpus, labels.where("doc_id % 3 > 0"))
    held = rate_documents(corpus, *model).join(labels.where("doc_id % 3 = 0"), "doc_id").where("not base_failed").toPandas()
    right = held["kept"] == (held["quality"] == 1)
    assert len(held) > 50 and right.mean() > 0.9
    odd = rate_documents(docs, *model).toPandas()
    assert len(odd) == docs.count() and not odd[odd["n_words"] == 0]["kept"].any()
    assert rate_documents(no_docs, *fit_quality(no_docs, labels)).count() == 0


def test_every_labelled_document_counts(spark, monkeypatch):
    n = 40_000
    rows = spark.range(2 * n).selectExpr("id as doc_id", f"if(id < {n}, 'a', 'b') as text", "1 as quality").cache()
    share = (n + 1) / (2 * n + BUCKETS)
    ratio = fit_weights(rows, rows.where(f"doc_id < {n}")).ratio[ngrams("a")[0]]
    assert ratio == pytest.approx(np.log((n + PRIOR * share) / (n + PRIOR) / share), abs=1e-9)
    taken = []
    monkeypatch.setattr("citylake.llm.importance_quality.rejection_level", lambda badness, bad, documents: taken.append(documents.sum()) or 0.0)
    fit_quality(rows.withColumn("text", F.lit(" ".join(f"w{i}" for i in range(60)))), rows)
    assert taken == [rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).count()]


def ngrams(text):
    """Buckets of all words and neighbouring pairs, with plain integers."""
    values = [xxh64_intdigest(re.sub("[A-Z]", lambda m: m[0].lower(), w)) for w in words(text)]
    factor = 0x9E3779B97F4A7C15
    pairs = [(a * factor + b) * factor % 2**64 for a, b in zip(values, values[1:])]
    return [v >> 48 for v in values + pairs]


def test_quality_counts_and_score_as_by_hand(spark):
    texts = ["The mill #1 & the river. " * 4, "Äpfel & <b>Birnen</b> $5\n\nx\nx", "", None, "one", "* * *"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = fit_weights(table, table.where("doc_id = 1"))
    corpus, trusted = Counter(b for t in texts for b in ngrams(t)), Counter(ngrams(texts[1]))
    share = {b: (n + 1) / (sum(corpus.values()) + BUCKETS) for b, n in corpus.items()}
    ratio = {b: np.log((trusted[b] + PRIOR * p) / (sum(trusted.values()) + PRIOR) / p) for b, p in share.items()}
    for r in rate_documents(table, weights, 0.0).collect():
        text = texts[r["doc_id"]] or ""
        own = ngrams(text)
        assert r["word_chars"] == sum(map(len, words(text))) and r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["score"] == pytest.approx(sum(ratio[b] for b in own) / max(len(own), 1), abs=1e-9)


def test_severity_is_the_sum_over_features():
    weights = {"zorg": 1.5, "blic~": 0.5, "blic~3": 2.0, "mill": -0.25}
    model = SeverityModel(weights, np.array([1.0, 2.0, 4.0]))
    texts = ["Zorg! the mill", "blick blicks", "blick, blicks BLICKING zorg zorg", "", "no\u00a0zorg", "x"]
    for text, severity in zip(texts, model.severity(pa.array(texts))):
        total = sum(weights.get(f, 0) * np.log2(1 + n) for f, n in text_features(text)[1].items())
        assert severity == pytest.approx(sum(1 / (1 + np.exp(t - total)) for t in model.thresholds))
    assert model.severity(pa.array(texts))[2] > 2 > model.severity(pa.array(texts))[1]


def test_ordinal_regression_finds_its_own_model():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6000, 3))
    grades = np.searchsorted([-1.0, 0.5, 2.0], x @ [1.5, -1.0, 0.0] + rng.logistic(size=6000))
    rows, columns = np.divmod(np.arange(x.size), 3)
    weights, thresholds = fit_ordinal(rows, columns, x.ravel(), grades, 3)
    assert weights == pytest.approx([1.5, -1.0, 0.0], abs=0.12) and thresholds == pytest.approx([-1.0, 0.5, 2.0], abs=0.12)


def test_insults_are_learned_and_clean_texts_left_alone(spark, docs, no_docs):
    """Made-up texts: every toxic one holds one of three invented insults once or more."""
    rng = np.random.default_rng(5)
    lines, labels = [], []
    for i in range(600):
        own = [f"w{k}" for k in rng.integers(0, 400, 60)]
        if i % 3 == 0:
            own[: 1 + i % 5] = [("zorg", "blick", "Fnarly!")[i // 3 % 3]] * (1 + i % 5)
        lines.append((i, " ".join(own)))
        labels.append((i, int(i % 3 == 0)))
    corpus, known = spark.createDataFrame(lines, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_severity(corpus, known.where("doc_id < 400"))
    held = grade_toxicity(corpus, model).where("doc_id >= 400").toPandas()
    assert (held["toxic"] == (held["doc_id"] % 3 == 0)).mean() > 0.98
    odd = grade_toxicity(docs, model)
    assert odd.count() == docs.count() and odd.where("toxic").count() == 0 and grade_toxicity(no_docs, model).count() == 0
    assert grade_toxicity(docs, fit_severity(no_docs, known)).where("toxic").count() == 0


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((8, 8))
    pairs[:4, 4:] = pairs[4:, :4] = 10 + np.arange(16).reshape(4, 4)
    own = exchange_classes(pairs, classes=2)
    assert len(set(own[:4])) == len(set(own[4:])) == 1 and own[0] != own[4]


def test_neighbour_counts_are_packed_small_and_whole():
    rng = np.random.default_rng(2)
    counts = np.where(rng.random((50, 48)) < 0.2, rng.integers(0, [[9], [70_000]] * 25, (50, 48)), 0)
    cells = np.flatnonzero(counts)
    sizes, packed = pack_counts(cells, counts.ravel()[cells], 50)
    assert (unpack_counts(np.repeat(np.arange(50), sizes), packed, 50) == counts).all()
    assert len(pack_counts(np.array([7]), np.array([1]), 1)[1]) == 1 and len(pack_counts(np.array([7]), np.array([30_000]), 1)[1]) < 40


def test_transitions_are_probabilities():
    states = 26
    counts = np.random.default_rng(0).integers(0, 50, states * states + states)
    assert np.exp(transition_logs(counts)).sum(axis=1) == pytest.approx(np.ones(states))


def test_scores_beat_single_word_counts_on_unseen_documents(spark, data_dir):
    corpus = table(spark, data_dir, "documents")
    found = score_documents(corpus).toPandas().set_index("doc_id")
    fold = lambda text: [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(text)]  # A-Z only
    texts = {r["doc_id"]: [*fold(r["text"]), None] for r in corpus.collect()}
    counts = Counter(w for i, own in texts.items() if not is_held_out(i) for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in texts.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert found.loc[i, "base_score"] == pytest.approx(base) and found.loc[i, "n_known"] == sum(w in counts for w in own)
        assert found.loc[i, "held_out"] == (zlib.crc32(str(i).encode()) % 10 == 0)
    held = found[found["held_out"]]
    assert (found["train_tokens"] == total).all() and held["score"].sum() > 0.95 * held["base_score"].sum()


def test_seed_words_are_the_most_frequent_of_all_documents(spark):
    """Made-up texts, a block each: their one common word is rarer in every block than ten words of its own."""
    ids = [i for i in range(20) if not is_held_out(i)][:8]
    lines = [(i, " ".join([f"own{i}x{k}" for k in range(10)] * 3 + ["common"] * 2)) for i in ids]
    corpus = spark.createDataFrame(spark.sparkContext.parallelize(lines, len(lines)), "doc_id long, text string")
    found, _, _ = _seed_classes(corpus.mapInArrow(_encode_blocks, BLOCK), 1)
    assert found.tolist() == [xxh64_intdigest("common")]


def test_scores_do_not_depend_on_how_documents_are_dealt_out(spark, data_dir):
    corpus = table(spark, data_dir, "documents")
    one, many = (score_documents(corpus.repartition(n, "doc_id"), seed_words=100).toPandas().set_index("doc_id")["score"].sort_index() for n in (1, 9))
    assert many.to_numpy() == pytest.approx(one.to_numpy())


def test_scores_of_odd_documents(docs, no_docs):
    found = score_documents(docs).toPandas()
    assert len(found) == docs.count() and (found["score"] <= 0).all() and found["n_tokens"].min() == 1
    assert score_documents(no_docs).count() == 0
