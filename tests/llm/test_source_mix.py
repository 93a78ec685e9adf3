"""The mixture's targets against a plain computation, and its schedule."""

from __future__ import annotations

from saldo.llm import mixing


def plain_targets(sizes: dict, share: float = 1.5, most: float = 2.0) -> dict:
    """Raise all sources together by weight; one that reaches its limit stops there."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_equal_a_plain_computation(spark):
    for sizes in ({"a": 100, "b": 5000, "c": 900, None: 40}, {"b": 10, "a": 10}, {"é": 7, "z": 1000, "Z": 300, "": 1}):
        found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"))
        want = plain_targets(sizes)
        assert {r.source: round(r.target, 6) for r in found.collect()} == {s: round(t, 6) for s, t in want.items()}


def test_every_stretch_of_the_schedule_has_the_wanted_mixture(spark):
    rows = [(i, source, "word " * 50) for i, source in enumerate(["a"] * 600 + ["b"] * 600 + ["c"] * 600)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    target = plain_targets({s: 30000 for s in "abc"})
    taken = mixing.words_taken(documents).filter("taken > 0").select("first_slot", "doc_id").collect()
    assert taken
    mixed = [r.source for r in mixing.mixed_documents(documents).collect()]
    for start in range(0, len(mixed) - 300, 300):
        stretch = mixed[start:start + 300]
        for source in "abc":
            assert abs(stretch.count(source) / 300 - target[source] / sum(target.values())) < 0.12
    slots = {r.doc_id: r.first_slot for r in taken}
    early = {s: sum(slots.get(i, 10**9) < 20 for i, source, _ in rows if source == s) for s in "abc"}
    assert min(early.values()) > 0
