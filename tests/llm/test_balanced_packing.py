"""Balanced packing: full sequences, whole documents and even costs."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from saldo.llm.balanced_packing import LINEAR_COST, TOKENIZER_FILE, balanced_pieces, balanced_plan
from saldo.llm.tokens import WordEncoder, default_tokenizer

DOCUMENT = "doc_id long, text string, length string, ids string, offset string"


def _filled(places):
    """Per sequence, (offset, part, piece's length) of what lies in it; per length, the parts of each piece."""
    sequences, pieces = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for length, low, high, start, part, first, offset in places:
        for rank in range(low, high):
            sequences[first + rank - low].append((offset, part, length))
            pieces[length][rank].append((start, part))
    return sequences, pieces


def _covers(spans, size):
    at = 0
    for start, length, *_ in sorted(spans):
        if start != at:
            return False
        at += length
    return at == size


def test_plan_fills_every_sequence_and_cuts_pieces_without_loss():
    chosen = random.Random(3)
    for capacity, most in ((8, 8), (64, 64), (2048, 700), (2048, 2048)):
        counts = Counter(chosen.randint(1, most) for _ in range(2000))
        sequences, pieces = _filled(balanced_plan(counts, capacity))
        assert {n: len(p) for n, p in pieces.items()} == dict(counts)
        assert all(_covers(parts, n) for n, p in pieces.items() for parts in p.values())
        sizes = Counter(sum(part for _, part, _ in s) for s in sequences.values())
        assert all(_covers(s, sum(part for _, part, _ in s)) for s in sequences.values())
        assert all(n == capacity or (n & (n - 1) == 0 and times == 1) for n, times in sizes.items())
    assert balanced_plan({}) == []


def test_costs_are_closer_than_in_order_of_arrival():
    chosen = random.Random(5)
    lengths = [min(900, int(chosen.lognormvariate(5, 1.2)) + 1) for _ in range(20_000)]

    def spread(sequences):
        costs = [sum(n * (LINEAR_COST + n) for n in s) for s in sequences]
        return max(costs) - min(costs)

    sequences, _ = _filled(balanced_plan(Counter(lengths)))
    balanced = [[part for _, part, _ in s] for s in sequences.values() if sum(part for _, part, _ in s) == 2048]
    arrival, left = [[]], 2048
    for n in lengths:
        while n:
            part = min(n, left)
            arrival[-1].append(part)
            n, left = n - part, left - part
            if not left:
                arrival.append([])
                left = 2048
    assert spread(balanced) < 0.5 * spread(arrival[:-1])


def test_pieces_hold_the_tokenizers_ids(spark):
    chosen = random.Random(1)
    texts = [None, "", "   ", "One", "one", "a  B\n\nc\x1c", "é ü 中文 İ 😀 <|endoftext|>"]
    texts += [" ".join("".join(chosen.choices("abcdefgh", k=5)) for _ in range(n)) for n in (5000, *range(40, 300, 9))]
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    encoder = WordEncoder(default_tokenizer(TOKENIZER_FILE))
    whole = {i: encoder._whole(t or "") + (1).to_bytes(4, "little") for i, t in enumerate(texts)}
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in balanced_pieces(spark.createDataFrame(rows, DOCUMENT)).collect():
        assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][4 * r.start : 4 * (r.start + r.length)])
        assert r.doc_tokens == len(whole[r.doc_id]) // 4
        parts[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(_covers(parts[i], len(ids) // 4) for i, ids in whole.items())
    assert all(_covers(s, sum(n for _, n in s)) for s in sequences.values())
    assert balanced_pieces(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_repeated_rows_are_packed_each_on_its_own(spark):
    rows = balanced_pieces(spark.createDataFrame([(None, "same text", "", "", "")] * 3, DOCUMENT)).collect()
    assert sum(r.length for r in rows) == 3 * rows[0].doc_tokens
