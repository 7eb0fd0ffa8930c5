"""SimHash groups and benchmark passages against brute force on rows made up for the test."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import xxhash

import corpus_pipeline
from loanbook.llm import decontamination, near_duplicates


def texts(n: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(400)]
    return [" ".join(draw.choices(words, k=draw.randint(30, 120))) for _ in range(n)]


def plain_simhash(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int], radius: int = 3) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {i: find(i) for i in prints}


def test_groups_equal_brute_force_with_odd_rows(spark):
    base = texts(60)
    near = [t + " tail" for t in base[:20]] + [t.replace(" ", "\n ", 1) for t in base[:10]]
    rows = list(enumerate([*base, *near, *base[:5], None, "", " \t", "One", "one", "É x", "long " * 5000]))
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in rows], "doc_id long, text string, fingerprint double")
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    want = {i: plain_simhash(t) for i, t in rows}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == want
    assert {i: r.component_id for i, r in found.items()} == brute_groups(want)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(brute_groups(want).values()))


def test_empty_table_has_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0


def test_bucket_links_connect_all_close_pairs_in_pieces(spark, monkeypatch):
    draw = np.random.default_rng(3)
    base = int(draw.integers(1 << 62))
    prints = sorted({base ^ sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False)) for _ in range(300)})
    want = brute_groups(dict(enumerate(prints)))
    monkeypatch.setattr(near_duplicates, "PIECE", 40)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_duplicates.close_links(spark.createDataFrame([(p,) for p in signed], "print long"), 3)
    roots = {r.node: r.root for r in near_duplicates.connected(links).collect()}
    groups = [roots.get(p, p) for p in signed]
    assert len(set(zip(groups, want.values()))) == len(set(groups)) == len(set(want.values()))


def test_masks_find_every_allowed_set_of_exchanged_words():
    for span in range(decontamination.WINDOW, 2 * decontamination.WINDOW):
        places = [sum(1 << p + i for p in mask) for mask in decontamination.MASKS for i in range(span - mask[-1])]
        allowed = span - math.ceil(decontamination.SIMILARITY * span)
        for exchanged in itertools.combinations([1 << i for i in range(span)], allowed):
            assert any(not seen & sum(exchanged) for seen in places), (span, exchanged)


def test_leaks_are_found_and_clean_rows_are_not(spark):
    items = texts(8, seed=5)
    clean = texts(12, seed=9)
    passage = items[3].split()[5:25]
    exchanged = [w if i % 7 != 3 else "other" for i, w in enumerate(passage)]
    docs = [(1, clean[0] + " " + items[2] + " " + clean[1]), (2, clean[2] + " " + " ".join(exchanged).upper() + "! " + clean[3]),
            (3, clean[4] + " " + " ".join(passage[:8]) + " " + clean[5]), (4, None), (5, ""), (None, items[1]), (6, clean[6]), (1, clean[7])]
    benchmark = [*enumerate(items), (8, None), (9, "too short"), (None, clean[6])]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    rows = {r.doc_id: (r.item_id, r.n_words) for r in found.collect()}
    assert rows == {1: (2, len(items[2].split())), 2: (3, rows[2][1])} and rows[2][1] >= decontamination.WINDOW
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), nothing).count() == 0


def test_short_items_are_found_whole_and_word_for_word(spark):
    clean = texts(8, seed=9)
    items = ["Who wrote it?", "what is the tallest hill of all", "name one river that runs through both of the towns", "Why", "!"]
    docs = [clean[0] + " who wrote it " + clean[1], items[1], clean[2] + " " + items[2].upper(), "who wrote", clean[3] + " what is the tallest tree of all " + clean[4],
            "runs through both of the towns " + clean[5], "x why who wrote it", "name one river that runs through both of the", clean[6]]
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {r.doc_id: (r.n_items, r.item_id, r.n_words) for r in found.collect()} == {0: (1, 0, 3), 1: (1, 1, 7), 2: (1, 2, 10), 6: (2, 0, 3)}


def test_rows_with_null_or_repeated_ids_are_judged_by_their_texts(spark, tmp_path):
    a, b, c, leaked = texts(4, seed=11)
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (None, a), (None, c), (None, leaked), (3, leaked + " end")], "doc_id long, text string")
    single = near_duplicates.without_near_duplicates(docs)
    ids = {r.text: r.doc_id for r in single.collect()}
    assert single.count() == 4 and ids == {a: 1, b: 2, c: None, leaked + " end": 3}
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.text for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).distinct().collect() if r.doc_id is None) == sorted([a, c])


def test_widened_masks_find_every_allowed_set_of_exchanged_words():
    for span in range(decontamination.WINDOW, 2 * decontamination.WINDOW):
        seeds = {sum(1 << p + i for p in (*mask, *group)) for mask, groups in decontamination.BESIDE.items() for group in groups
                 for i in range(max(0, -group[0]), span - max(mask[-1], group[-1]))}
        allowed = span - math.ceil(decontamination.SIMILARITY * span)
        exchanged = np.array([sum(1 << p for p in places) for places in itertools.combinations(range(span), allowed)])
        missed = exchanged
        for seed in seeds:
            missed = missed[missed & seed != 0]
        assert len(missed) == 0, span


def test_phrases_of_many_items_do_not_pair_all_documents_with_all_items(spark, monkeypatch):
    draw = random.Random(5)
    phrase = "which of the following statements about the text is "
    said = lambda n: " ".join("".join(draw.choices("abcdefghijkl", k=5)) for _ in range(n))
    items = [phrase + said(30) for _ in range(200)]
    docs = [said(20) + " " + phrase + said(20) for _ in range(300)]
    leaked = items[7].split()
    leaked[3], leaked[15], leaked[22] = "x", "y", "z"
    docs += [said(10) + " " + " ".join(leaked), said(9) + " " + phrase + " ".join(items[9].split()[9:14]) + " " + said(9)]
    passages = []
    scan = decontamination.suspicious_passages
    monkeypatch.setattr(decontamination, "suspicious_passages", lambda *given: passages.append(scan(*given)) or passages[-1])
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {r.doc_id: (r.item_id, r.n_words) for r in found.collect()} == {300: (7, 39), 301: (9, 14)}
    # Of the 300 documents that only have the phrase, the filter lets some pass by chance; none of them through the phrase.
    assert passages[0].select("doc_id").distinct().count() < 50
