"""Encoding, classifiers, page text, archives, chat and quality on small rows made up for the test."""

from __future__ import annotations

import base64
import math
import random
import string
import time
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
import zstandard
from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from loanbook.llm import archives, byte_pairs, chat, html_text, language_id, ngram_scores, quality, queries, toxicity

PIECES = ["'", "re", "s", "ll", " ", "  ", "\n", "\t", "a", "the", "ing", "é", "ß", "12", "!", "...", "😀", "\u3000", "<|endoftext|>", "aaaa"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks()


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("reference", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_any_text_is_encoded_as_from_left_to_right(ranks, reference):
    small = byte_pairs.Encoder(ranks)

    @settings(max_examples=300, deadline=None)
    @given(st.one_of(st.text(max_size=60), st.lists(st.sampled_from(PIECES), max_size=60).map("".join)))
    def check(text):
        assert small.encode(text) == reference(text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_pairs, "LEAF_CHARS", 8)
        check()
        for text in ("a" * 5000, "ab" * 3000, " " * 4000 + "x", "\n \n" * 900):
            assert small.encode(text) == reference(text)


def test_documents_survive_the_round_trip(spark, ranks, reference):
    texts = ["Hello  world's end\n", None, "", "é" * 3000, "Hello  world's end\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = docs.select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("tokens"))
    rows = encoded.select("*", byte_pairs.decode(F.col("tokens"), ranks).alias("data")).collect()
    assert {r.doc_id: (list(r.tokens), bytes(r.data).decode()) for r in rows} == {i: (reference(t or ""), t or "") for i, t in enumerate(texts)}


def test_misspelt_insults_score_higher_than_clean_text():
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioustrnl", k=5)) for _ in range(300)]
    clean = [" ".join(draw.choices(words, k=40)) for _ in range(300)]
    toxic = [t + " you blockhead " for t in clean[:100]]
    model = toxicity.train([0] * 200 + [1] * 100, clean[100:] + toxic)
    assert model.score(clean[5] + " you blockheadd") > 0.5 > model.score(clean[6])
    assert 0 <= model.score(None) <= 1
    assert 0 <= toxicity.train([], []).score("x") <= 1


def test_held_out_toxicity_and_language(spark):
    folder = data_dir("sf0.1")
    scored = queries.toxicity_scores(spark, folder).where("held_out").join(queries.table(spark, folder, "labels"), "doc_id")
    right = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] > 0.8 * (right[1, 1] + right.get((1, 0), 0)) and right[0, 0] > 0.97 * (right[0, 0] + right.get((0, 1), 0))
    found = queries.document_languages(spark, folder).where("held_out").join(queries.table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language():
    model = language_id.train(["en", "fr"] * 20, ["the house and the garden", "la maison et le jardin"] * 20)
    langs, scores = model.predict(["the garden", "le jardin\nla maison", None, "", "12 !", "x"])
    assert langs[:5] == ["en", "fr", "und", "und", "und"] and list(scores[2:5]) == [0, 0, 0]
    assert language_id.train([], []).predict(["text"])[0] == ["und"]


def test_languages_never_learned_are_dropped(spark):
    folder = data_dir("sf0.1")
    known = [r.text for r in queries.table(spark, folder, "documents").where("length(text) > 500").orderBy("doc_id").limit(20).collect()]
    others = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
              "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.", "12 !", None]
    mixed = known[0][:300] + "\n" + next(t for t in known[1:] if t != known[0])[:300]
    docs = spark.createDataFrame([(t,) for t in [*known, mixed, *others]], "text string")
    assert sorted(r.text for r in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()) == sorted([*known, mixed])


def test_scores_equal_counted_backoff(spark):
    texts = ["a b a b c", "a b c", "", None, "!!", "z", "a b a b c", "b b c a", "c b c b"]
    docs = spark.createDataFrame([(None if i == 7 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {7 if r.doc_id is None else r.doc_id: r for r in ngram_scores.ngram_scores(docs).collect()}
    words = [[] if not t or t == "!!" else t.split() for t in texts]
    grams = lambda t: Counter(tuple(["", "", *t][i + 3 - k : i + 3]) for i in range(len(t)) for k in (1, 2, 3))
    assert len(rows) == len(texts)
    for i, t in enumerate(words):
        others = sum((grams(o) for j, o in enumerate(words) if j != i), Counter())
        others[()] = sum(len(o) for j, o in enumerate(words) if j != i)
        others["",] = others["", ""] = sum(bool(o) for j, o in enumerate(words) if j != i)
        total = 0.0
        for at in range(len(t)):
            gram = tuple(["", "", *t][at : at + 3])
            scores = [0.4**cut * others[gram[cut:]] / others[gram[cut:-1]] for cut in range(3) if others[gram[cut:]]]
            total += math.log10(scores[0] if scores else 0.4**2 * 0.5 / others[()])
        assert rows[i].n_words == len(t)
        assert rows[i].score is None if not t else rows[i].score == pytest.approx(total / len(t))


def test_scores_leave_no_ngrams_on_disk(spark):
    def size():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return sum(f.stat().st_size for d in folders for f in Path(d).rglob("shuffle_*") if f.exists())

    draw = random.Random(5)
    texts = [(i, " ".join(f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{chr(97 + draw.randrange(26))}" for _ in range(400))) for i in range(1000)]
    docs, before = spark.createDataFrame(texts, "doc_id long, text string"), size()
    scores = ngram_scores.ngram_scores(docs)
    until = time.time() + 20  # files go shortly after the job that used them
    while size() > before + 500_000 and time.time() < until:
        time.sleep(0.5)
    assert size() <= before + 500_000
    assert scores.where("score < 0").count() == 1000


def test_page_text_without_surroundings():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header><nav><a href="/a">Menu</a></nav>
      <div class="cookie-notice">We use cookies on this long and winding site.</div><article><h1>A &amp; B</h1><p>One <b>two</b>
      three.<br>Four<p>Short.<p><a href="x>y">Link</a></p><div id="comments"><p>Reader says a lot of things about this.</p></div></article>
      <aside><p>More from the side bar</p></aside><!-- <p>no</p> --><footer>&copy; Site</footer>"""
    tree = html_text.train()
    assert html_text.extract(page, tree) == "A & B One two three. Four Short. Link"
    assert [html_text.extract(p, tree) for p in (None, "", "<", "<p", "<a \"" * 2000)][:3] == ["", "", ""]


def test_old_archives_become_responses_and_revisits(spark):
    def arc(version, fields, records):
        info = f"{version} 0 Test\nfields\n".encode()
        head = b"filedesc://x 0.0.0.0 20000101000000 text/plain " + (b"200 - - 0 x " if version == 2 else b"") + str(len(info)).encode() + b"\n" + info
        return head + b"".join(f"http://a/ {i} 1.2.3.4 2000010100000{i} text/html {fields}{len(b)}\n".encode() + b + b"\n" for i, b in records)

    http = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
    first = arc(1, "", [(1, http + b"same\r\n\r\nbody"), (2, http)])
    second = arc(2, "200 - - 9 x ", [(3, http + b"same\r\n\r\nbody"), (4, http + b"other"), (5, b"plain")])
    files = spark.createDataFrame([("a.arc", bytearray(first)), ("b.arc", bytearray(second)), ("c.arc", None)], "archive string, content binary")
    rows = queries.archived_captures(files).collect()
    kinds = Counter((r.record_type, r.payload_bytes) for r in rows)
    assert kinds == {("response", 12): 1, ("revisit", 12): 1, ("response", 0): 1, ("response", 5): 1, ("resource", 5): 1}
    original = next(r for r in rows if (r.record_type, r.payload_bytes) == ("response", 12))
    assert next(r for r in rows if r.record_type == "revisit").refers_to == original.record_id
    with pytest.raises(ValueError):
        list(archives.arc_records(b"not an archive\n"))


def test_typed_parts_and_imitated_control_strings(spark):
    # The turns below are made up for the test.
    odd = "\\<|end|>\n \\\\<\\| <|turn|>"
    part = lambda kind, text=None, ref=None, units=None: (kind, text, ref, units)
    turns = [(1, 0, "user", [part("text", odd), part("image", ref="cat.png", units=2.0), part("audio", ref="a.wav", units=1.5), part("text", "?")]),
             (1, 1, "assistant", [part("text", odd)]), (1, 1, "assistant", [part("text", odd)]), (1, None, None, None), (2, 0, "assistant", [part("text", None), part("video", "x")])]
    rows = spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    texts = chat.conversations(chat.format_turns(rows))
    found = {r.conv_id: r for r in texts.join(chat.read_back(texts), "conv_id").collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [("", ""), ("user", odd + "<|image|><|audio|>?"), ("assistant", odd), ("assistant", odd)]
    assert found[1].trained == [odd, odd] and found[2].trained == []
    assert [(a.ref, a.tokens) for a in found[1].attachments] == [("cat.png", 512), ("a.wav", 38)]


def test_quality_counts_and_bands():
    pack = zstandard.ZstdCompressor(level=quality.LEVEL)
    repeated = "one two three four five six seven eight nine "
    assert quality.measure(repeated * 3 + "\n# x\n# x\n", pack)[:5] == (31, 112, 2, 1, 27)
    assert quality.measure(None, pack) == (0, 0, 0, 0, 0, False)
    assert not quality.within_bands((repeated * 50).encode(), pack)
    assert not quality.within_bands(random.Random(1).randbytes(5000), pack)


def test_encoded_text_is_outside_the_bands():
    # Encoded lines and random letters are made up for the test.
    draw, pack = random.Random(3), zstandard.ZstdCompressor(level=quality.LEVEL)
    lines = lambda text: "\n".join(text[i : i + 76] for i in range(0, len(text), 76))
    for size in (192, 256, 384, 512, 1024, 2048, 4096, 10_000, 16_384, 60_000):
        encoded = lines(base64.b64encode(draw.randbytes(size)).decode())[:size]
        assert not quality.within_bands(encoded.encode(), pack), size
        if size > 192:
            assert not quality.within_bands(lines("".join(draw.choices(string.ascii_letters, k=size)))[:size].encode(), pack), size
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randint(2, 8))) for _ in range(800)]
    prose = " ".join(draw.choices(words, k=8000))[: 6 * quality.CHUNK]
    assert quality.within_bands(prose.encode(), pack)
    hidden = prose[: 4 * quality.CHUNK] + lines(base64.b64encode(draw.randbytes(2 * quality.CHUNK)).decode())[: 2 * quality.CHUNK]
    assert not quality.within_bands(hidden.encode(), pack)
