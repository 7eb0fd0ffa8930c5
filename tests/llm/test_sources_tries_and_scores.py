"""Source divergences and prefix tries against brute force, quality scores on held-out labels."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from conftest import data_dir

from loanbook.llm import divergence, prefix_trie, quality_scores, queries

DOCS = "doc_id long, lang string, source string, text string, term string, n long"


def compared(rows, min_docs, top):
    """All divergences, worked out source by source (rows of lang, source, text)."""
    texts = [tuple(v or "" for v in row) for row in rows]
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        docs[lang].update(set(words))
        counts[lang, source].update(words)
    out = []
    for lang in {row[0] for row in texts}:
        terms = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for l, s in counts if l == lang]

        def shares(found):
            return {t: 1 + 10**9 * (found[t] + 5) // (sum(found[k] for k in terms) + 5 * len(terms)) for t in terms}

        p = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in terms), o.encode()) for o in sources if o != s]
            above = [(whole[t] - p[s][t], t.encode()) for t in terms if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return Counter(out)


@pytest.mark.parametrize("sources_per_block, terms_per_block, held", [(32, 2048, 200_000), (2, 3, 4)])
def test_divergences_equal_brute_force(spark, monkeypatch, sources_per_block, terms_per_block, held):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", sources_per_block)
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms_per_block)
    monkeypatch.setattr(divergence, "COUNTS_HELD", held)
    words = "the The ÉTÉ été don't a-b x1y Zoo zoo ünd rare".split()
    rows = [("en", f"s{i % 7}", " ".join(words[(i * k) % len(words)] for k in range(i % 9))) for i in range(60)]
    rows += [("fr", "only", "mot mot"), ("fr", "only", "mot"), ("de", "a", "selten"), ("de", "b", None), ("en", "s0", "the " * 3000),
             (None, None, "the"), ("", "s1", ""), ("en", "silent", None), ("en", "s1", "the zoo"), ("en", "s1", "the zoo")]
    docs = spark.createDataFrame([(i, *row, "clashing name", 1) for i, row in enumerate(rows)], DOCS)
    found = divergence.divergences(docs, min_docs=2, top_terms=3)
    assert Counter(tuple(r) for r in found.collect()) == compared(rows, 2, 3)


def test_divergences_without_documents(spark):
    assert divergence.divergences(spark.createDataFrame([], DOCS)).count() == 0


def trie_of(conversations):
    """The nodes of all prefixes, worked out one by one (conv_id to a tuple of role and text)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        saved = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        found = [below(child) for child in children[node]]
        return sum(n for n, _ in found) or 1, saved + sum(s for _, s in found)

    out = []
    for node, ids in members.items():
        ending = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children[node]), *below(node), hashlib.sha256(ending.encode()).hexdigest()))
    return Counter(out)


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ENDS_PER_ROW", 3)
    # Made-up chats: many equal ones, one that continues them, null and repeated turn numbers, null roles and texts.
    rows = [(c, t, role, text) for c in range(20, 40) for t, (role, text) in enumerate([("system", "be kind"), ("user", "one two  three")])]
    rows += [(5, 0, "system", "be kind"), (5, 1, "user", "one two  three"), (5, 2, "assistant", "four"), (-3, 1, "user", "hi"), (-3, None, "system", "be kind"),
             (7, 1, None, None), (8, 1, "", ""), (9, 2, "user", "b"), (9, 2, "user", "a"), (9, 2, "user", "a"), (10, 1, "us", "er x"), (11, 1, "user", " x"),
             (None, 1, "user", "in no conversation"), (12, 0, "user", "word " * 50_000)]
    turns = prefix_trie.ordered_turns(spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn int, role string, text string, depth int"))
    silent = spark.createDataFrame([(4, [])], turns.schema)
    found = Counter(tuple(r) for r in queries.shared_prefixes(turns.unionAll(silent)).collect())
    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            expected[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    assert found == trie_of({4: (), **{c: tuple(t[1:] for t in sorted(said)) for c, said in expected.items()}})


def test_trie_without_conversations(spark):
    turns = prefix_trie.ordered_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert queries.shared_prefixes(turns).count() == 0


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    scored = queries.quality_predictions(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality")
    hits = Counter((r["quality"], r["predicted"]) for r in scored.join(labels, "doc_id").collect())
    assert hits[1, 1] >= 0.98 * (hits[1, 1] + hits[1, 0])
    assert hits[0, 0] >= 0.9 * (hits[0, 0] + hits[0, 1])


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = "One two two THREE!! four, 5 five\n" * 40
    ids, weights = quality_scores.bag(text)
    monkeypatch.setattr(quality_scores, "PIECE_BYTES", 330)
    ids_of_pieces, of_pieces = quality_scores.bag(text)
    # Only pairs across the ends of pieces are missing.
    assert set(ids_of_pieces) <= set(ids)
    assert abs(of_pieces - weights[[list(ids).index(i) for i in ids_of_pieces]]).max() < 0.02
    assert len(quality_scores.bag("x" * 2000)[0]) >= 2


def test_quality_scores_of_odd_texts(spark):
    model = quality_scores.train([1, 0] * 20, [quality_scores.bag(t) for t in ("plain words here", "BUY!! BUY!! NOW!!") * 20])
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "SELL!! SELL!!"), (4, "other plain words here"), (5, "\u0000 \U0001F600")], "score int, text string")
    scores = {r[0]: r[1] for r in rows.select("score", quality_scores.quality_score(rows["text"], model)).collect()}
    assert scores[1] == scores[2] and scores[3] < 0.5 < scores[4] and all(0 <= s <= 1 for s in scores.values())
    nothing = spark.createDataFrame([], "doc_id long, text string, quality int")
    assert quality_scores.fit(nothing, nothing).score("any") == 0.5
