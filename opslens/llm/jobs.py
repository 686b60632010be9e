"""Prepare the texts of a data set for training: one job for each operator, over whole tables.

Every job takes a session and the folder of the tables ``documents`` (doc_id, text,
lang, source), ``benchmark`` (item_id, text), ``conversations`` (conv_id, turn, role, text)
and ``embeddings`` (vec_id, embedding), and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.llm import alignment, chat, decontamination, divergence, language, licenses, neardup, packing, secrets, sharding, tokenfile, tokens, vectors
from opslens.sources.tables import read_table, scratch_path

SHARDS = 40


def _documents(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return read_table(spark, base, "documents").select("doc_id", "text", *columns)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language, by profiles learned from labelled documents.

    A quarter of the documents, chosen by a checksum of their ID, is ``held_out`` from
    learning, so the labels there measure how good the predictions are.
    """
    docs = _documents(spark, base, "lang").withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), profiles)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each tokenised document goes in training sequences of fixed length."""
    settings = tokens.tokenizer_json(tokens.default_path("word_bpe_49k.json"))
    packed = packing.pack_documents(_documents(spark, base), settings)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each document: how many of each kind, and where."""
    docs = _documents(spark, base)
    found = secrets.find_secrets(docs, secrets.learn_formats(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each document mentions, and where the best-known phrases stand."""
    found = licenses.find_licenses(_documents(spark, base))
    places = F.col("phrase_places.word")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrase_places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats passages of test items, and of which."""
    found = decontamination.find_leaks(_documents(spark, base), read_table(spark, base, "benchmark"))
    hit = decontamination.covered_words()
    return found.select(
        "doc_id",
        F.col("leak_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("leak_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak_items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of equal and near-equal texts of every document."""
    return neardup.near_duplicates(_documents(spark, base))


def token_file(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to a token file and list what it holds, read back from it."""
    path = scratch_path(spark, "tokens")
    tokenfile.write_tokens(_documents(spark, base), tokens.tokenizer_json(tokens.default_path("byte_bpe_50k.json")), path)
    return tokenfile.read_documents(spark, path)


def conversation_log(conversations: DataFrame) -> DataFrame:
    """Conversations as an event log: each turn is a message."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def formatted_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Mark up conversations, write them, and describe each from what was written."""
    path = scratch_path(spark, "chat")
    chat.format_conversations(conversation_log(conversations)).write.parquet(path)
    read = spark.read.parquet(path).select("conv_id", "parts", F.array_join("parts.text", "").alias("formatted"))
    read = read.select("conv_id", chat.read_messages(F.col("formatted")).alias("turns"), chat.learned_text(F.col("parts")).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and place in it; shards have near-equal bytes and keep equal texts together."""
    dealt = sharding.shard_documents(_documents(spark, base), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How a byte-level and a word-piece tokenizer align on every document, and how usual its links are."""
    with open(tokens.default_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    digest = {"groups_sha256": F.sha2("groups", 256)}
    found = alignment.align_documents(_documents(spark, base), tokens.tokenizer_json(tokens.default_path("byte_bpe_50k.json")), model, digest)
    return found.withColumn("groups_sha256", F.coalesce("groups_sha256", F.lit("")))


def linked_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """How many vectors are near each vector, which component links join it to, and whether it is the one kept of that."""
    found = vectors.link_vectors(read_table(spark, base, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """Which sources of a language use other words than its others, and which words those are."""
    return divergence.audit_sources(read_table(spark, base, "documents"))
