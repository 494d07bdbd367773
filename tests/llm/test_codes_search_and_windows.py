"""Vector codes, ranked search and window packing against brute force.

All vectors and texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import ranked_search, vector_codes, window_packing
from millrace.llm.tokens import tokenizer_file


def test_nearest_entries_are_exact_for_any_length():
    rng = np.random.default_rng(1)
    for length in (1, 2, 3, 5, 8, 12):
        vectors, entries = rng.integers(-9, 9, (200, length)), rng.integers(-9, 9, (7, length))
        entries[5] = entries[2]
        distances = ((vectors[:, None] - entries) ** 2).sum(axis=2)
        found, distance = vector_codes.nearest(vectors, entries)
        assert found.tolist() == distances.argmin(axis=1).tolist() and distance.tolist() == distances.min(axis=1).tolist()


def _codes_by_hand(rows):
    """The codes of ``(vec_id, vector, label)`` in plain integers."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    cut = {r[0]: [[math.floor(4096 * x) for x in r[1][p * len(r[1]) // 8 : (p + 1) * len(r[1]) // 8]] for p in range(8)] for r in kept}
    books = [[cut[r[0]][p] for r in kept[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), number) for number, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            groups = {}
            for parts in cut.values():
                groups.setdefault(nearest(parts[p], book)[1], []).append(parts[p])
            books[p] = [[sum(column) // len(groups[n]) for column in zip(*groups[n])] if n in groups else entry for n, entry in enumerate(book)]
    found = {key: [nearest(parts[p], books[p]) for p in range(8)] for key, parts in cut.items()}
    errors = {key: sum(distance for distance, _ in parts) for key, parts in found.items()}
    by_label = Counter()
    for r in kept:
        by_label[r[2]] += errors[r[0]]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {(r[0], "".join(f"{n:02x}" for _, n in found[r[0]]), errors[r[0]], by_label[r[2]], digest) for r in kept}


@pytest.mark.parametrize("count", [0, 5, 120])
def test_compressed_vectors_match_plain_integers(spark, scratch_dir, count):
    rng = random.Random(count)
    rows = [(i, [rng.gauss(0, 0.5) for _ in range(24)], rng.choice([1, 2, None])) for i in range(count)]
    rows += [(500, None, 1), (501, [None] + [0.5] * 23, 1), (502, [math.nan] + [0.5] * 23, 2), (503, [-math.inf] * 24, None)]
    rows += [(600 + i, rows[0][1], 1) for i in range(3 if count else 0)]  # equal vectors
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    table.repartition(5).write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert {tuple(r) for r in vector_codes.compressed_vectors(spark, scratch_dir).collect()} == _codes_by_hand(rows)


def _ranked_by_hand(docs, queries, k):
    def terms(text):
        lowered = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(found) for _, found in held), sum(sum(found.values()) for _, found in held)
    df = Counter(term for _, found in held for term in found)
    rows = set()
    for item, text in queries:
        scored = []
        for doc_id, found in held:
            m = 50 + 50 * sum(found.values()) * n_docs // n_terms
            score = 0
            for term in set(terms(text)) & found.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += weight * (1_000_000_000 * found[term] // (1000 * found[term] + 20 * m))
            if score > 0:
                scored.append((-score, doc_id))
        rows |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return rows


def test_search_ranks_like_scoring_every_document(spark, scratch_dir):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Straße", "ÀB", "x²", "東京"]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choice(words[: rng.choice([5, 40, len(words)])]).title() for _ in range(n))
    docs = [(i, text(rng.choice([1, 3, 20, 60, 400]))) for i in rng.sample(range(10_000), 700)]
    docs += [(20_000, None), (20_001, ""), (20_002, "-- !"), *((30_000 + i, docs[0][1]) for i in range(40))]
    queries = [(i, text(rng.choice([1, 2, 8, 30]))) for i in range(30)] + [(98, ""), (99, None), (100, "unheard-of"), (101, docs[0][1])]
    ranked_search.build_index(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string").repartition(3), scratch_dir)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    rows = ranked_search.search(spark, scratch_dir, asked, 10).collect()
    assert {tuple(r) for r in rows} == _ranked_by_hand(docs, queries, 10) and len(rows) == len(set(rows))


def test_lists_are_pruned_without_losing_a_hit():
    rng = np.random.default_rng(5)
    for k in (1, 7):
        lists, scores = [], np.zeros(3000, np.int64)
        for weight, n in ((1, 2900), (3, 1500), (40, 300), (900, 20), (0, 50)):
            docs = np.sort(rng.choice(3000, n, replace=False))
            shares = rng.integers(1, 70_000, n)
            blocks = ranked_search._packed_blocks(docs, shares, np.arange(0, n, 16)).to_pylist()
            lists.append(ranked_search._PostingList(weight, int(shares.max()), blocks))
            scores[docs] += weight * shares
        top, top_scores = ranked_search.best_documents(lists, k, stretch=100)
        expected = np.lexsort((np.arange(3000), -scores))[:k]
        assert top.tolist() == expected.tolist() and top_scores.tolist() == scores[expected].tolist()
        assert len(lists[0].read) < len(lists[0].blocks) // 2


def test_an_empty_index_finds_nothing(spark, scratch_dir):
    ranked_search.build_index(spark.createDataFrame([], "doc_id long, text string"), scratch_dir)
    assert ranked_search.search(spark, scratch_dir, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0


def test_open_windows_give_the_least_room_that_is_enough():
    rng, windows, rooms = random.Random(2), window_packing.OpenWindows(100), {}
    for number in range(2000):
        if rng.random() < 0.5:
            rooms[number] = rng.randint(1, 100)
            windows.add(number, rooms[number])
        else:
            length = rng.randint(1, 100)
            found = windows.take(length)
            fitting = [room for room in rooms.values() if room >= length]
            assert (found[1] if found else None) == min(fitting, default=None)
            if found:
                assert rooms.pop(found[0]) == found[1]


def test_windows_hold_every_token_once_without_padding(spark):
    path = tokenizer_file(window_packing.TOKENIZER)
    rng = random.Random(8)
    texts = [None, "", "a  b\n\n", "many words in a row " * 300] + [" ".join(rng.choice(["zwölf", "Boxkämpfer", "jagen", "x"]) for _ in range(rng.randint(1, 90))) for _ in range(80)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, length string")
    rows = window_packing.window_sequences(docs, path, window=64, end_id=2).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in [*enumerate(texts), (None, "no id")]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert all(r.doc_tokens == len(ids) and r.length == len(r.ids) // 4 for r in own)
    for number in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64 and (at == 64 or at.bit_count() == 1)
    assert len(rows) < len(texts) + 2 * len({r.sequence_id for r in rows})


def test_checksums_and_empty_tables(spark, scratch_dir):
    schema = "doc_id long, text string"
    spark.createDataFrame([(4, "some words here")], schema).write.parquet(f"{scratch_dir}/full/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/empty/documents.parquet")
    rows = window_packing.document_windows(spark, f"{scratch_dir}/full").collect()
    ids = [*Tokenizer.from_file(tokenizer_file(window_packing.TOKENIZER)).encode("some words here", add_special_tokens=False).ids, 2]
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    assert window_packing.document_windows(spark, f"{scratch_dir}/empty").count() == 0
