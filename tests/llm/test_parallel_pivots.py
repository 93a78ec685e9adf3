"""Near-duplicate vectors in special places: nearly parallel ones, and ones near many borders of cells."""

from __future__ import annotations

import numpy as np

from saldo.llm import vector_groups
from saldo.llm.vector_groups import near_duplicate_vectors


def test_scaled_copies_keep_all_their_links(spark):
    numbers = np.random.default_rng(3)
    one = numbers.normal(size=16)
    rows = [(i, 1, (one * numbers.uniform(0.1, 9)).tolist(), "x", 2) for i in range(400)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, cell string, width int")
    for per_cell in (20, 10_000):
        got = near_duplicate_vectors(vectors, per_cell=per_cell).collect()
        assert len(got) == 400 and {(r.n_links, r.component_id) for r in got} == {(399, 0)}
        assert [r.vec_id for r in got if r.kept] == [0]


def test_no_pair_is_compared_twice(spark, monkeypatch):
    """Vectors in all directions lie near most borders, and yet pairs of cells hold no more than all pairs of vectors."""
    numbers = np.random.default_rng(4)
    base = numbers.normal(size=(300, 32))
    x = np.vstack([base, base + numbers.normal(size=base.shape) * 0.03])
    vectors = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "vec_id long, label int, embedding array<float>")
    pairs = spark.sparkContext.accumulator(0)
    members_of = vector_groups.members_of

    def counted(batch):
        for left, right, members in members_of(batch):
            part = members["part"].to_numpy()
            pairs.add(int((part == left).sum() * (part == right).sum()))
            yield left, right, members

    monkeypatch.setattr(vector_groups, "members_of", counted)
    monkeypatch.setattr(vector_groups, "PART_ROWS", 50)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(vectors, per_cell=60).collect()}
    assert got == {i: (1, i % 300) for i in range(600)}
    assert 0 < pairs.value <= 600 * 600
