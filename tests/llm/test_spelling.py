"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from saldo.llm.spelling import letter_runs, near_words, spelling_variants


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _vocabulary(seed, letters, shortest, longest, count):
    chosen = random.Random(seed)
    return sorted({"".join(chosen.choices(letters, k=chosen.randint(shortest, longest))) for _ in range(count)})


def test_the_sorted_scan_finds_exactly_the_words_one_edit_away():
    for letters in ("ab", "abcdé"):
        words = _vocabulary(1, letters, 1, 9, 500)
        for word in words[::5]:
            assert list(near_words(words, word)) == [w for w in words if _one_edit(word, w)]
    assert list(near_words([], "abc")) == []


def _expected(counts, times=5):
    form, rows = {}, []
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * counts[w]:
            form[w] = best
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return sorted(rows, key=lambda r: r[0])


def test_variants_equal_brute_force_also_where_groups_are_dealt_again(spark):
    chosen = random.Random(2)
    counts = {w: chosen.choice([5, 5, 6, 26, 140, 800]) for w in _vocabulary(3, "aabcdeü", 6, 9, 700)}
    counts |= {w: 5 for w in _vocabulary(4, "xy", 6, 8, 300)}
    rows = [(w, "", "") for w, n in counts.items() for _ in range(n)] + [("rarely", "", "")] * 4 + [("short", "", "")] * 9 + [(None, "", "")] * 9
    words = spark.createDataFrame(rows, "word string, n string, form string")
    for group_words in (4096, 6):
        got = spelling_variants(words, group_words=group_words).collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == _expected(counts)


def test_empty_tables_and_runs_of_letters(spark):
    texts = [(1, "Straße, ÉTÉ x1y\nİ×", "a"), (2, None, "b"), (3, "", "c")]
    runs = letter_runs(spark.createDataFrame(texts, "doc_id long, text string, word string"))
    assert [r.word for r in runs.collect()] == ["straße", "ÉtÉ", "x", "y", "×"]
    assert spelling_variants(runs.filter("false")).count() == 0
