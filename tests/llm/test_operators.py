"""The corpus operators against brute force, exact round trips and held-out rows, odd rows included."""

from __future__ import annotations

import itertools
import json
import math
import random
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.llm import mixing, nearest, packing, quality, secret_scan, shingle_join, token_files, tool_calls, toxicity, vector_groups
from saldo.llm.tokens import WordEncoder, default_tokenizer

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size string, label string"


def documents(spark, texts, source=lambda i: f"s{i % 3}"):
    """Rows with two more columns whose names clash with the operators' own."""
    rows = [(i, t, "en", source(i), None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def words(seed, count):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefgh", k=5)) for _ in range(count))


ODD = [None, "", "   ", "one", "one", "a  b\n\nc\t", "é ü 中文 😀 <|endoftext|>", words(1, 9000)]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD + [words(i, 40 + 7 * i) for i in range(40)], lambda i: None if i % 7 == 0 else f"s{i % 3}")


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def test_mix_meets_targets_and_repeats_evenly(odd):
    rows = mixing.words_taken(odd).collect()
    assert len(rows) == odd.count() and rows == mixing.words_taken(odd).collect()
    by_source = {}
    names = {r.doc_id: r.source for r in odd.collect()}
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id]))
        assert r.taken <= 2 * r["size"]
        taken, target = by_source.get(names[r.doc_id], (0, r.target))
        by_source[names[r.doc_id]] = taken + r.taken, target
    assert all(abs(taken - target) <= 0.5 for taken, target in by_source.values())
    assert math.isclose(sum(t for _, t in by_source.values()), 1.5 * sum(r["size"] for r in rows))


def test_packing_plan_places_each_piece_once():
    chosen = random.Random(2)
    for capacity in (7, 64, 2048):
        lengths = [chosen.randint(1, capacity) for _ in range(3000)]
        counts = {n: lengths.count(n) for n in set(lengths)}
        filled, ranks = {}, {n: set() for n in counts}
        for length, low, high, first, each, offset in packing.packing_plan(counts, capacity):
            for rank in range(low, high):
                ranks[length].add(rank)
                start = offset + (rank - low) % each * length
                filled.setdefault(first + (rank - low) // each, []).append((start, start + length))
        assert all(ranks[n] == set(range(c)) for n, c in counts.items())
        for spans in filled.values():
            spans.sort()
            assert spans[0][0] == 0 and spans[-1][1] <= capacity
            assert all(a[1] == b[0] for a, b in itertools.pairwise(spans))
        assert len(filled) <= 1.03 * sum(lengths) / capacity + 1 + sum(n > capacity / 2 for n in lengths) * 0.1


def test_pieces_hold_the_tokenizers_ids(odd, empty):
    encoder = WordEncoder(default_tokenizer())
    whole = {r.doc_id: encoder._whole(r.text or "") + bytes(4) for r in odd.collect()}
    got = {}
    for r in packing.packed_pieces(odd).collect():
        assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][4 * r.start : 4 * (r.start + r.length)])
        got[r.doc_id] = got.get(r.doc_id, 0) + r.length
    assert got == {k: len(v) // 4 for k, v in whole.items()}
    assert packing.packed_pieces(empty).count() == 0


def test_word_by_word_encoding_equals_whole_texts():
    encoder, chosen = WordEncoder(default_tokenizer()), random.Random(4)
    parts = ["a", "Be", "é", " ", "  ", "\n", "\t", ".", ",", "'s", "1", "½", "\x85", "\xa0", "中", "<|endoftext|>", "\x1c", "ʰ"]
    for _ in range(5000):
        text = "".join(chosen.choices(parts, k=chosen.randint(1, 8)))
        assert encoder.encode(text) == encoder._whole(text), repr(text)


def test_token_files_return_every_document(spark, odd, empty, tmp_path):
    encoder = WordEncoder(default_tokenizer())
    token_files.write_token_files(odd, str(tmp_path / "some"))
    start = 0
    for want, got in zip(odd.orderBy("doc_id").collect(), token_files.read_token_files(spark, str(tmp_path / "some")).orderBy("doc_id").collect(), strict=True):
        ids = encoder._whole(want.text or "") + bytes(4)
        assert tuple(got) == (want.doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += got.n_tokens
    token_files.write_token_files(empty, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_boundaries_select_and_take_little_space():
    values = np.cumsum(np.random.default_rng(1).integers(0, 900, 20_000))
    code = token_files.Boundaries.encode(values)
    assert (code.all() == values).all()
    assert all(code.select(i) == values[i] for i in (0, 1, 63, 64, 65, 9999, 19_999))
    assert 8 * (len(code.low) + len(code.high) + len(code.samples)) < 12.5 * len(values)


def vectors(spark, seed=5):
    numbers = np.random.default_rng(seed)
    centres = numbers.normal(size=(12, 8))
    rows = [(i, i % 3 if i % 11 else None, (centres[i % 12] + numbers.normal(size=8) * (0.02 if i % 2 else 0.6)).tolist()) for i in range(400)]
    rows += [(400 + i, 1, rows[1][2]) for i in range(5)]
    rows += [(500, 1, None), (501, 1, [0.0] * 8), (502, 1, [float("nan")] * 8), (503, 1, [None, 1.0]), (504, 1, [])]
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")


@pytest.mark.parametrize("per_cell", [2, 1000])
def test_top_k_equals_brute_force(spark, per_cell):
    usable = vectors(spark).filter("vec_id < 500").select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x * 64).cast("double")).alias("vector"))
    rows = usable.collect()
    got = {tuple(r) for r in nearest.highest_products(usable.filter("id % 20 = 0"), usable, 4, per_cell).collect()}
    want = set()
    for q in rows:
        if q.id % 20 == 0:
            scores = sorted((-float(np.dot(q.vector, r.vector)), r.id) for r in rows if r.id != q.id)
            want |= {(q.id, n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])}
    assert got == want


def test_equal_queries_are_dealt_into_chunks(spark):
    rows = spark.range(2000).select("id", F.array(F.lit(1.0), F.lit(2.0)).alias("vector"), F.lit(0).alias("cell")).localCheckpoint()
    sizes = [r["count"] for r in nearest.in_chunks(rows, 100).groupBy("cell", "chunk").count().collect()]
    assert sum(sizes) == 2000 and len(sizes) == 20 and max(sizes) < 150
    usable = vectors(spark).filter("vec_id < 500").select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    whole, dealt = (
        {(r.query_id, r["rank"], r.id) for r in nearest.highest_products(usable.filter("id % 20 = 0"), usable, 4, 1000, n).collect()}
        for n in (1000, 3)
    )
    assert whole == dealt and len(whole) == 4 * 21


def components(links):
    label = {n: n for n in links}
    while True:
        then = {n: min([label[n], *(label[m] for m in links[n])]) for n in links}
        if then == label:
            return label
        label = then


@pytest.mark.parametrize("per_cell", [20, 10_000])
def test_vector_groups_equal_brute_force(spark, per_cell):
    rows = vectors(spark)
    unit = {r.vec_id: (r.label, np.array(r.embedding, float) / np.linalg.norm(r.embedding)) for r in rows.collect() if r.vec_id < 500}
    links = {r.vec_id: [] for r in rows.collect()}
    for (a, (la, x)), (b, (lb, y)) in itertools.permutations(unit.items(), 2):
        if la is not None and la == lb and x @ y >= 0.98:
            links[a].append(b)
    label = components(links)
    got = {tuple(r) for r in vector_groups.near_duplicate_vectors(rows, per_cell=per_cell).collect()}
    assert got == {(n, len(links[n]), label[n], label[n] == n) for n in links}


def test_similar_texts_equal_brute_force(spark, empty):
    chosen, texts = random.Random(6), [*ODD, *["the same words come here again"] * 30]
    for seed in range(12):
        base = words(seed, 120).split()
        for changes in range(6):
            changed = list(base)
            for _ in range(changes):
                changed[chosen.randrange(len(changed))] = "other"
            texts.append(" ".join(changed))
    sets = [set(shingle_join.shingles(t).tolist()) for t in texts]
    links = {i: [j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)}
    label = components(links)
    rows = documents(spark, texts)
    assert {tuple(r) for r in shingle_join.similar_texts(rows).collect()} == {(i, len(links[i]), label[i]) for i in links}
    assert shingle_join.one_of_each_class(rows).count() == len(set(label.values()))
    assert shingle_join.similar_texts(empty).count() == 0


def test_toxicity_learns_from_texts_without_words(spark):
    table = spark.createDataFrame([(1, "", 0), (2, None, 1), (3, "12 !", 0), (4, "some words", 1)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert 0 < model.score(toxicity.Reader(model.bucket).rows("")) < 1


def test_toxicity_learns_pairs_and_scores_held_out_rows(spark):
    # Invented words: "grub" is an insult only beside the name of a group.
    chosen, rows = random.Random(7), []
    for i in range(1200):
        insult, group = chosen.random() < 0.5, chosen.random() < 0.5
        rows.append((i, " ".join([words(i % 50, 20), *["grub"] * insult, *["northfolk"] * group]), int(insult and group)))
    table = spark.createDataFrame([*rows, (5000, None, None), (5001, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.scored_documents(table.drop("toxic"), table.select("doc_id", "toxic")).collect()
    want = {i: toxic for i, _, toxic in rows}
    held_out = [r for r in scored if r.held_out and r.doc_id in want]
    assert sum(r.predicted == want[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert len(scored) == 1202 and all(0 <= r.score <= 1 for r in scored)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored)


def test_quality_keeps_clean_documents(spark, empty):
    bad = [words(i, 60).replace(" ", "### ") if i % 2 else "again " * 80 for i in range(150)]
    rows = documents(spark, [words(i, 30 + i) for i in range(300)] + bad + [None, ""])
    labels = rows.filter("doc_id % 3 > 0").select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    kept = {r.doc_id for r in quality.good_documents(rows, labels).collect()}
    assert len(kept & set(range(300))) >= 298 and len(kept & set(range(300, 450))) <= 2
    assert quality.good_documents(rows, labels.limit(0)).count() == rows.count()
    assert quality.scored_quality(empty, labels).count() == 0


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials.
    key, random_key = "AKIA" + "Q7" * 9, "x9Kq2LmP0vRt7YwZ3bNc8HdF5gJs1A"
    texts = [f'é password = "{"s3cr" * 3}" end', f"id {key}.", "deadbeef" * 4, "token=abc", None, f"the bearer said {random_key} twice", "no secret_identifier_name_here"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    assert found[0] == [("assign", 2, 26)] and found[1] == [("access", 3, 25)] and found[2] == [("hex", 0, 32)]
    assert found[3] == found[4] == found[6] == []
    assert found[5] == [("novel", 16, 16 + len(random_key))]
    masked = {r.doc_id: r.text for r in secret_scan.without_secrets(documents(spark, texts)).collect()}
    assert masked[1] == "id [secret]." and masked[3] == "token=abc" and masked[4] is None


def test_repeated_secrets_are_found():
    # Made-up credentials.
    key, scanner = "x9Kq2LmP0vRt7YwZ3bNc8HdF5gJs1A4u", secret_scan.Scanner(b"")
    for text in (
        f"bearer {key}\nbearer {key}\n", f"credential {key} " + "so it was " * 17 + f"credential {key}",
        f"bearer {key} at host.com/{key} with bearer com/{key}",
    ):
        found = {(a, b) for _, a, b in scanner.spans(text)}
        assert {m.span(1) for m in re.finditer(rf"(?:bearer|credential) ((?:com/)?{key})", text)} <= found


def test_every_string_near_a_sensitive_name_is_measured():
    # Made-up credentials.
    signs = string.ascii_letters + string.digits + "+/"
    chosen, scanner = random.Random(8), secret_scan.Scanner(b"billing service production private key the secret for")
    keys = ["".join(chosen.choices(signs, k=32)) for _ in range(12)]
    body = "\n".join(["".join(chosen.choices(signs, k=64)) for _ in range(20)] + ["Zx81a=="])
    for text, secrets in (
        ("tokens: " + ", ".join(keys), keys),
        (f"the secret for billing-service-production is {keys[0]}", keys[:1]),
        (f"{keys[0]} is the api key", keys[:1]),
        (f"credentials:\n  {keys[0]}\n  {keys[1]}", keys[:2]),
        (f"auth_key={keys[0]}", keys[:1]),
        (f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----", [body]),
        (f"{keys[0]} " + "so it was " * 20 + "secret", []),
    ):
        assert [text[a:b] for kind, a, b in scanner.spans(text) if kind == "novel"] == secrets


def test_tool_calls_are_linked_in_order(spark):
    # Invented chat turns.
    tools = {"sum": [tool_calls.Parameter("b", "number"), tool_calls.Parameter("a", "string", required=False)]}
    calls = spark.createDataFrame(
        [
            (1, 1, "x", "sum", '{"b": 2, "a": "q"}', ["y"]), (1, 2, "y", "sum", '{"b": "no"}', []), (1, 3, "z", "sum", "{}", ["x", "gone"]),
            (1, 4, "c", "other", "{}", ["d"]), (1, 5, "d", "sum", "not json", ["c"]), (2, 1, "x", "sum", '{"b": 1.5}', None), (2, 2, None, None, None, None),
        ],
        "conv_id long, turn long, call_id string, name string, arguments string, after array<string>",
    )
    results = spark.createDataFrame([(1, 9, "x", "late"), (1, 2, "x", "first"), (1, 9, "x", "late"), (2, 2, "none", "lost"), (2, 3, None, "nameless")], "conv_id long, turn long, call_id string, content string")
    rows = tool_calls.linked_calls(calls, results, tools).collect()
    got = {(r.conv_id, r.turn): r for r in rows if r.answered is not None}
    assert [got[1, t].level for t in range(1, 6)] == [1, 0, 2, None, None]
    assert [got[1, t].problem for t in range(1, 6)] == [None, "b is not of type number", "missing b", "unknown tool", "arguments are no JSON object"]
    assert got[1, 1].json == '{"arguments":{"a":"q","b":2},"id":"x","name":"sum","result":"first"}'
    assert json.loads(got[2, 1].json)["arguments"] == {"b": 1.5} and not got[2, 1].answered
    assert len(got) == 7 and got[2, 2].problem == "unknown tool"
    others = sorted((r.conv_id, r.turn, r.problem, json.loads(r.json)["result"]) for r in rows if r.answered is None)
    late = (1, 9, "further result to a call", "late")
    assert others == [late, late, (2, 2, "result without a call", "lost"), (2, 3, "result without a call", "nameless")]
