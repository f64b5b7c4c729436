"""The operators applied to whole tables: `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import chat_format, chat_repair, classifier
from headway.llm import credentials as credential_scan
from headway.llm import languages as language_model
from headway.llm import leaks, mixing, near_copies, passages, rules, token_files, urls
from headway.llm.storage import shared_folder
from headway.sources.tables import read_table


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix with weights 1, 2, 3 over the sources takes each document."""
    plan = mixing.mixing_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and the keep verdict of each document."""
    judged = rules.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *rules.LADDER, "level")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy component of each document, by 4-word shingles."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"), shingle_words=4)


def credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document, with how many look live and how many are copied examples."""
    return credential_scan.find_credentials(read_table(spark, tables_dir, "documents"))


# Sites whose pages are taken or left out whatever the model says.
URL_RULES = (
    ("com/", True),
    ("example.com/en/", False),
    ("www.example.com/en/", True),
    ("net/es/", False),
    ("net/fr/", False),
)


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the URL model."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that learns from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_model.fit(docs.where(~held_out))
    return language_model.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def quality_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good and not toxic, with its verdict."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return classifier.classify_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), good)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    return passages.remove_repeats(read_table(spark, tables_dir, "documents"), kept_text=False)


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the files they are written to."""
    return tokenized(read_table(spark, tables_dir, "documents"))


def tokenized(docs: DataFrame) -> DataFrame:
    """Writes token files of `docs` with the tokenizer in $TOKENIZER_DIR and describes what they hold."""
    folder = shared_folder(docs.sparkSession, "tokens")
    token_files.write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(docs.sparkSession, folder, with_ids=False)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, also edited ones: one row per document and item."""
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def chat_repairs(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns of each conversation."""
    lines = F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    return chat_repair.repair_conversations(conversations).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the trainable text of each conversation, read back from its formatted text."""
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("replies", "")
    return chat_format.read_chats(chat_format.format_chats(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("replies").cast("long").alias("examples"),
    )
