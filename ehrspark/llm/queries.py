"""Every operator of this subpackage over the tables of a folder.

Each function takes a session and the folder that holds the tables and returns
one row per document, vector or piece, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ehrspark.llm import (
    alignment, byte_pairs, conversations, embeddings, language, mixing, packing, personal_data, quality, repeats,
    simhash, token_store)
from ehrspark.llm.storage import new_path, read_table
from ehrspark.llm.tokens import tokenizer_file

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the common kinds and all spans."""
    kinds = ("email", "ip", "card", "phone")
    listed = ", ".join(f"'{k}'" for k in kinds)
    place = "s -> concat_ws(':', s.kind, s.start, s.end)"
    return personal_data.find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in kinds),
        F.expr(f"sha2(array_join(transform(filter(spans, s -> s.kind in ({listed})), {place}), ','), 256)"
               ).alias("base_sha256"),
        F.expr(f"array_join(transform(spans, {place}), ',')").alias("spans"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality ledger of every document with the verdicts of two policies."""
    ledger = quality.evaluate(read_table(spark, root, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failed")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources by weight takes of every document."""
    return mixing.mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target",
        F.expr("aggregate(taken, 0L, (n, r) -> n + r.count)").alias("taken"))


def token_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All documents' token ids written to a store of byte planes and read back."""
    path = new_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, root, "documents"), path, tokenizer_file(VOCABULARY, folder), end=2)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All documents packed into training sequences, every source in proportion."""
    return packing.pack_documents(
        read_table(spark, root, "documents"), tokenizer_file(VOCABULARY, folder), end=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language.learn(docs.where(~held_out))
    return language.predict(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near duplicates and its group."""
    return embeddings.near_duplicates(read_table(spark, root, "embeddings"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that is not the beginning of a longer one, as chat text."""
    return conversations.maximal_conversations(read_table(spark, root, "conversations"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that occur earlier."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def round_trips(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document's byte-level BPE ids and the text they decode to, as digests."""
    path = tokenizer_file(BYTE_VOCABULARY, folder)
    encoded = byte_pairs.encode(read_table(spark, root, "documents"), path)
    return byte_pairs.decode(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How every document's tokens in one vocabulary correspond to those in another one."""
    found = alignment.link_statistics(
        read_table(spark, root, "documents"), tokenizer_file(BYTE_VOCABULARY, folder),
        tokenizer_file(PIECE_VOCABULARY, folder))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
