"""Page layouts, label probabilities against all label paths, bounded batches, damaged archives and long overlaps."""

from __future__ import annotations

import gzip
import itertools
import random

import numpy as np

import corpus_pipeline
from loanbook.llm import archives, decontamination, html_text, language_id


def said(n: int, word: str) -> str:
    return " ".join([word] * n)


def features_of(node) -> set:
    return set() if node.feature is None else {node.feature} | features_of(node.left) | features_of(node.right)


def test_tree_uses_link_density_of_blocks_and_neighbours():
    assert {1, 3, 5} <= features_of(html_text.train())


def test_names_that_only_sound_like_surroundings_are_kept():
    page = f"""<body><div class="site-header"><a href="/">Home</a></div><article><div class="post-header"><h1>The title</h1></div><p>{said(30, 'body')}</p>
      <h2 id="related-work">Related work</h2><p>{said(5, 'more')}</p><section id="social-policy"><p>{said(5, 'policy')}</p></section>
      <div class="ad">Buy now</div><ul class="share"><li><a href="t">Post</a><li><a href="m">Mail</a></ul><p>{said(4, 'end')}</p>
      <div id="comments"><article class="comment-body">I agree with all of this</article></div></article>
      <aside><article><h2>A teaser</h2>{said(40, 'teaser')}</article></aside><footer>&copy; me</footer>"""
    kept = ["The title", said(30, "body"), "Related work", said(5, "more"), said(5, "policy"), said(4, "end")]
    assert html_text.extract(page, html_text.train()) == " ".join(kept)


def test_pages_without_an_article_element():
    page = f"""<body><div><a href="/">Home</a> <a href="/n">News</a></div><div><a href="/1">One</a></div><div class="content"><h1>A plain title</h1><p>{said(40, 'x')}</p>
      <p>{said(3, 'short')}</p><p>{said(50, 'y')}</p></div><div class="comments"><p>{said(60, 'comment')}</p></div>"""
    assert html_text.extract(page, html_text.train()) == " ".join(["A plain title", said(40, "x"), said(3, "short"), said(50, "y")])


def test_label_probabilities_equal_those_over_all_paths():
    draw = np.random.default_rng(4)
    c = language_id.chains(["one two three\nfour five", "six", "seven eight nine ten"])
    potentials, moves = draw.normal(size=(len(c.hashes), 3)), draw.normal(size=(3, 3))
    model = language_id.LanguageModel(["a", "b", "c"], np.zeros((3, 1)), np.zeros(0), np.zeros((1, 3)), moves)
    found, _ = model.marginals(c, potentials)
    want = np.zeros_like(found)
    for start, length in zip(c.starts, c.lengths):
        for path in itertools.product(range(3), repeat=int(length)):
            weight = np.exp(sum(potentials[start + i, label] for i, label in enumerate(path)) + sum(moves[p, q] for p, q in itertools.pairwise(path)))
            want[start + np.arange(length), path] += weight
    assert np.allclose(found, want / want.sum(axis=1, keepdims=True), atol=1e-5)


def test_long_texts_are_labelled_in_bounded_parts(monkeypatch):
    model = language_id.train(["en", "fr"] * 20, ["the house and the garden", "la maison et le jardin"] * 20)
    texts = ["the garden\n" * 50 + "la maison " * 60, "x" * 700, None, "le jardin", ""]
    whole = model.predict(texts)
    monkeypatch.setattr(language_id, "BATCH_CHARS", 100)
    parts = list(language_id.batches([t or "" for t in texts]))
    assert max(sum(len(text) for _, text in batch) for batch in parts) <= 100
    assert ["".join(text for batch in parts for row, text in batch if row == i) for i in range(5)] == [t or "" for t in texts]
    cut = model.predict(texts)
    assert whole[0] == cut[0] and np.allclose(whole[1][[0, 2, 3, 4]], cut[1][[0, 2, 3, 4]], atol=0.02)


def test_damaged_payloads_are_noticed(spark, tmp_path):
    # A made-up archive record, written once as it is and once with a letter changed.
    def record(payload: bytes) -> bytes:
        block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        fields = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:{archives.digest_of(b'whole')}\r\nContent-Type: application/http\r\nContent-Length: {len(block)}"
        return fields.encode() + archives.END + block + archives.END

    with gzip.open(f"{tmp_path}/a.gz", "wb") as file:
        file.write(record(b"whole") + record(b"whale"))
    rows = archives.read_warc(spark, str(tmp_path)).collect()
    assert [(r.payload_bytes, f"sha1:{r.digest}" == r.fields["WARC-Payload-Digest"]) for r in rows] == [(5, True), (5, False)]


def test_frames_stay_small(spark, monkeypatch):
    monkeypatch.setattr(archives, "BYTES_PER_FRAME", 10)
    content = b"filedesc://x 0.0.0.0 20000101000000 text/plain 2\n1\n\n" + b"".join(b"http://a/ 1.1.1.1 20000101000000 text/html 6\nbody%d%d\n" % (i, i) for i in range(9))
    found = archives.read_arc(spark.createDataFrame([("a", bytearray(content))], "archive string, content binary"))
    assert sorted(bytes(r.payload) for r in found.collect()) == [b"body%d%d" % (i, i) for i in range(9)]


def test_overlaps_are_reported_whole(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(260)]
    item, around = words[:220], words[220:]
    # The last 60 words have every other one exchanged: no seed lies there, yet 190 of all 220 are equal.
    said = [w if i < 160 or i % 2 else "other" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(around[:20] + said + around[20:]))], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.n_words) for r in found] == [(1, 220)]


def test_documents_may_have_any_other_columns(spark, tmp_path):
    passage = said(3, "one two three four five six seven")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, passage, 1, 2, "x"), (2, "clean", 1, 2, "y")], "doc_id long, text string, found int, n_items int, item_id string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]
