"""Exact and near duplicates, components and source mixing on built documents.

All texts are made up for the tests.
"""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from millrace.llm import components, exact_dedup, language_id, mixing, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def documents(spark, texts, source="a"):
    rows = [(i, text, "en", source, len(text or ""), "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_equal_texts_share_a_name_over_many_blocks(spark):
    long = "".join(random.Random(1).choices("abc \n", k=70))
    texts = [long, long + "x", long, "x" + long, "", None, long[:35] * 2, long[:35] * 2, "é" * 9, "é" * 9, "é" * 8]
    rows = exact_dedup.duplicate_report(documents(spark, texts), block_chars=4).collect()
    plain = [text or "" for text in texts]
    for row in rows:
        same = [i for i, text in enumerate(plain) if text == plain[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))


def test_repeated_rows_and_null_ids_leave_one_row_of_each_text(spark):
    rows = [(1, "one text"), (1, "one text"), (None, "one text"), (None, "other"), (None, "third"), (1, "fourth")]
    docs = spark.createDataFrame([(i, text, None, None, None, "extra") for i, text in rows], SCHEMA)
    for kept in (exact_dedup.drop_exact_duplicates(docs), simhash.drop_near_duplicates(docs)):
        assert kept.columns == docs.columns
        assert sorted(row.text for row in kept.collect()) == ["fourth", "one text", "other", "third"]


def test_empty_tables_give_empty_results(spark):
    nothing = documents(spark, ["x"]).where("false")
    assert exact_dedup.duplicate_report(nothing).count() == 0
    assert simhash.near_duplicate_groups(nothing).count() == 0
    assert mixing.mix(nothing).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    random.Random(2).shuffle(chain)
    links = spark.createDataFrame([*chain, *[(100, 101 + i) for i in range(20)], (7, 7)], "a long, b long")
    found = {row.node: row.root for row in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(21)}


@pytest.mark.parametrize("tallied_at_once", [256, 3])
def test_links_connect_exactly_what_lies_within_the_bit_distance(spark, monkeypatch, tallied_at_once):
    monkeypatch.setattr(simhash, "TALLIED_AT_ONCE", tallied_at_once)
    rng = random.Random(3)
    values = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            values.add(centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5))))
    signed = [value - (1 << 64) if value >> 63 else value for value in sorted(values)]
    root = {value: value for value in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {value: low if at == high else at for value, at in root.items()}
    frame = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    found = {row.node: row.root for row in components.connected_components(simhash.fingerprint_links(frame)).collect()}
    assert {value: found.get(value, value) for value in signed} == root


def test_targets_fill_small_sources_and_pass_the_rest_on(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 10), ("b", 900)], "source string, size long")
    found = {row.source: row.target for row in mixing.source_targets(sizes).collect()}
    left = 1.5 * 3010 - 200 - 20
    assert {key: round(value, 6) for key, value in found.items()} == {"a": 200, None: 20, "b": round(left * 2 / 3, 6), "c": round(left / 3, 6)}


def test_mix_meets_targets_and_agrees_on_reruns(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["word"] * rng.randint(0, 60)), None, "ab"[i % 3 > 0], 0, "x") for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first = mixing.mix(docs).collect()
    assert sorted(first) == sorted(mixing.mix(docs).collect())
    for source in "ab":
        own = [row for row in first if row.source == source]
        assert abs(sum(row.size * row.copies for row in own) - own[0].target) <= 60
    assert {row.copies for row in first} <= {0, 1, 2}
    assert mixing.repeat_by_mix(docs).count() == sum(row.copies for row in first)


def test_unequal_chances_are_kept(spark):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("a").alias("group"), F.lit(10).cast("long").alias("size"), F.when(F.col("id") % 2 == 0, 1.2).otherwise(0.6).alias("expected"))
    means = mixing.pareto_copies(rows).groupBy("expected").agg(F.avg("copies").alias("mean")).collect()
    assert all(abs(row["mean"] - row["expected"]) < 0.03 for row in means)


def test_a_very_long_document_leaves_no_gap_in_its_source(spark):
    rows = [(i, f"s{seed}", 20000 if i == seed * 1000 else 100, 0.5) for seed in range(40) for i in range(seed * 1000, seed * 1000 + 601)]
    rows += [(-1, "single", 1000, 0.6), (-2, "small", 1000, 0.4), (-3, None, 0, 0.5)]
    sampled = mixing.pareto_copies(spark.createDataFrame(rows, "doc_id long, group string, size long, expected double"))
    words = {row.group: row.words for row in sampled.groupBy("group").agg(F.sum(F.col("size") * F.col("copies")).alias("words")).collect()}
    assert words == {f"s{seed}": 40000 for seed in range(40)} | {"single": 1000, "small": 0, None: 0}


def test_gaps_are_offered_in_several_passes(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, "ab"[i % 2], rng.choice([3, 50, 700, 9000]), 0.3) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, group string, size long, expected double")
    whole = sorted(mixing.pareto_copies(docs).collect())
    monkeypatch.setattr(mixing, "OFFERED_AT_ONCE", 3)
    assert sorted(mixing.pareto_copies(docs).collect()) == whole
    for group in "ab":
        wanted = sum(0.3 * row.size for row in whole if row.group == group)
        assert abs(sum(row.size * row.copies for row in whole if row.group == group) - wanted) <= 1.5


def test_fingerprints_match_their_definition(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 4)
    for text in ("One two  THREE\nfour É é five six seven eight", "a b a b a b a b", "two words", "x", "no\u00a0break space here now"):
        words = "".join(c.lower() if c.isascii() else c for c in text).replace("\n", " ").split(" ")
        words = [word for word in words if word]
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == value
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_columns_of_any_name_stay(spark):
    names = ["_key", "_id", "_language", "key", "row", "copies", "rows", "language", "_copies"]
    rows = [(i, f"text number {i} of {i * i} about {'abc'[i % 3] * i}", "en", "s", 9, *[f"{name}{i}" for name in names]) for i in range(1, 30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *names])
    for kept in (exact_dedup.drop_exact_duplicates(docs), simhash.drop_near_duplicates(docs, max_bits=1), language_id.keep_identified(docs), mixing.repeat_by_mix(docs)):
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and {tuple(row) for row in found} <= set(rows)


def test_null_and_repeated_ids_keep_the_size_of_a_mix(spark):
    rng = random.Random(9)
    rows = [((None, i, i % 7)[i % 3], " ".join(rng.choices("abcdefgh", k=rng.randint(5, 40))), None, "ab"[i % 2], 0, "x") for i in range(900)]
    rows += [(None, "the same words in one row and the next", None, "a", 0, "x")] * 50
    docs = spark.createDataFrame(rows, SCHEMA)
    words = sum(len(row[1].split()) for row in rows)
    taken = [len(row.text.split()) for row in mixing.repeat_by_mix(docs).collect()]
    assert abs(sum(taken) - 1.5 * words) <= 80
