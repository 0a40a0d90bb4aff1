import pytest

from citylake.llm.fair_mix import mix_sources


def filled(sizes: dict, cycle=(5, 2, 1), most=3) -> dict:
    """Share out all sizes by weight, capping and resharing until nothing changes."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: cycle[k % len(cycle)] for k, s in enumerate(order)}
    capped: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(capped.values())
        open_weight = sum(w for s, w in weight.items() if s not in capped) or 1
        target = {s: capped.get(s, rest * weight[s] / open_weight) for s in order}
        over = {s: most * sizes[s] for s in order if s not in capped and target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def documents(spark, sources):
    rows = [(k * 100 + i, s, 3 + (i * 7) % 11) for k, (s, n) in enumerate(sources.items()) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


@pytest.mark.parametrize("sources", [{"a": 90, "b": 40, None: 30}, {"a": 2, "b": 5, "c": 80, "d": 70}, {"only": 20}])
def test_sources_reach_their_targets(spark, sources):
    found = mix_sources(documents(spark, sources)).toPandas()
    found["source"] = found["source"].where(found["source"].notna(), None)
    sizes = {s: int(found[found["source"].map(lambda x, s=s: x == s or x is s)]["size"].sum()) for s in sources}
    wanted = filled(sizes)
    for s in sources:
        own = found[found["source"].map(lambda x, s=s: x == s or x is s)]
        assert own["target"].iloc[0] == pytest.approx(wanted[s])
        assert abs((own["size"] * own["times"]).sum() - wanted[s]) <= 2 * found["size"].max()
        assert own["times"].max() - own["times"].min() <= 1 and own["times"].max() <= 3


def test_odd_rows_and_reruns(docs):
    sized = docs.selectExpr("doc_id", "source", "cast(coalesce(length(text), 0) as long) as size")
    first = mix_sources(sized).orderBy("doc_id").collect()
    assert first == mix_sources(sized.repartition(4)).orderBy("doc_id").collect()
    assert len(first) == docs.count() and all(r["times"] == 0 for r in first if r["size"] == 0)


def test_empty_table(no_docs):
    assert mix_sources(no_docs).count() == 0
