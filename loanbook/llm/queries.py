"""The operators applied to a folder that holds documents, labels, pages, benchmark and conversations.

Every function takes (spark, folder), works on whole tables and texts, and
returns one row per input row with the columns that its docstring names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import archives as records
from loanbook.llm import byte_pairs, chat, decontamination, divergence, html_text, language_id, near_duplicates, ngram_scores, prefix_trie
from loanbook.llm import quality, quality_scores, toxicity
from loanbook.llm.samples import fold
from loanbook.sources.workspace import new_work_dir

TOXICITY_FOLDS = 5
LANGUAGE_FOLDS = 3
LANGUAGE_HELD_OUT = 1
QUALITY_FOLDS = 4
QUALITY_HELD_OUT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    ranks = byte_pairs.read_ranks()
    encoded = table(spark, folder, "documents").select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("tokens"))
    both = encoded.select("doc_id", "tokens", byte_pairs.decode(F.col("tokens"), ranks).alias("decoded"))
    return both.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("tokens", " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), TOXICITY_FOLDS) != 0)
    return toxicity.fit(table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from a score of 0.5)."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, folder))
    scored = table(spark, folder, "documents").select("doc_id", (fold(F.col("doc_id"), TOXICITY_FOLDS) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def language_model(spark: SparkSession, folder: str) -> language_id.LanguageModel:
    """Trained on the documents with a known language outside the held-out fold."""
    return language_id.fit(table(spark, folder, "documents").where(fold(F.col("doc_id"), LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred and score."""
    found = language_id.language(F.col("text"), language_model(spark, folder))
    docs = table(spark, folder, "documents").select("doc_id", (fold(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT).alias("held_out"), found.alias("found"))
    return docs.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash group of every document: doc_id, fingerprint (16 hex digits) and component_id."""
    groups = near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: doc_id, contaminated, n_items, item_id and n_words of the longest one."""
    docs = table(spark, folder, "documents")
    found = decontamination.contaminated(docs, table(spark, folder, "benchmark"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.col("item_id").isNotNull().alias("contaminated"), F.coalesce("n_items", F.lit(0)).alias("n_items"), "item_id", F.coalesce("n_words", F.lit(0)).alias("n_words"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page: page_id, url, text and n_chars."""
    pages = table(spark, folder, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document: doc_id, the five counts, base_failed and kept.

    The base rule asks for 20 words, of which at most 30 % lie in repeated
    windows; the compression bands decide on the rest.
    """
    rows = table(spark, folder, "documents").select("doc_id", quality.quality(F.col("text")).alias("q")).select("doc_id", "q.*")
    rows = rows.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & F.col("in_bands")).alias("kept"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what is read back from the formatted texts.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars.
    """
    parts = turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    texts = chat.conversations(chat.format_turns(parts))
    lengths = F.length("formatted").cast("long").alias("formatted_chars")
    back = chat.read_back(texts.select("*", lengths))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def archived_captures(archives: DataFrame) -> DataFrame:
    """Convert ARC archives (archive, content) to WARC files, read these back and describe every capture.

    Returns record_id, header (the HTTP header), payload_bytes,
    payload_digest, record_type and refers_to (a record_id).  Payloads are
    measured as read; revisits hold none and state those of the payload that
    they refer to.
    """
    spark = archives.sparkSession
    folder = new_work_dir(spark, "warc")
    records.write_warc(records.to_warc(archives), folder)
    fields = F.col("fields")
    return records.read_warc(spark, folder).select(
        fields["WARC-Record-ID"].alias("record_id"),
        F.when(fields["Content-Type"].startswith("application/http"), F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1)).alias("header"),
        F.coalesce("payload_bytes", fields["WARC-Payload-Length"].cast("long")).alias("payload_bytes"),
        F.coalesce("digest", F.substring_index(fields["WARC-Payload-Digest"], ":", -1)).alias("payload_digest"),
        fields["WARC-Type"].alias("record_type"), fields["WARC-Refers-To"].alias("refers_to"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff score of every document against all others: doc_id, n_words and score."""
    return ngram_scores.ngram_scores(table(spark, folder, "documents"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Word use of every source against the others of its language: lang, source, part, item, value and rank."""
    return divergence.divergences(table(spark, folder, "documents"))


def shared_prefixes(conversations: DataFrame) -> DataFrame:
    """Shared beginnings of conversations (conv_id and turns, as from ``prefix_trie.ordered_turns``), one row per trie node.

    Returns conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words) and ends_sha256 over the conversations ending there.
    """
    nodes, ends = prefix_trie.build(conversations)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(prefix_trie.ends_digest(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))


def quality_model(spark: SparkSession, folder: str) -> quality_scores.QualityModel:
    """Trained on the labelled documents outside the held-out fold."""
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), QUALITY_FOLDS) != QUALITY_HELD_OUT)
    return quality_scores.fit(table(spark, folder, "documents"), labels)


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from a score of 0.7)."""
    score = quality_scores.quality_score(F.col("text"), quality_model(spark, folder))
    scored = table(spark, folder, "documents").select("doc_id", (fold(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))
