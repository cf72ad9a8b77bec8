"""Run the corpus operators with production settings on a directory's `documents`, `pages` and `embeddings` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscope.llm import (
    exact_dedup,
    extraction,
    language_id,
    mixing,
    packing,
    search,
    shards,
    simhash,
    warc,
)
from hearthscope.llm.tokens import Vocabulary
from hearthscope.sources.workspace import materialize_as_table, new_run_folder

SEQUENCE_TOKENS = 4096
END_ID = 1
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
TRAINING_MIX = mixing.Mix(weights=(5, 2, 1), budget=1.5, max_copies=2)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def training_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, key: str = "epoch-0"
) -> DataFrame:
    """Write all documents as shuffled shards of token ids, then read back each slot's metadata and checksum."""
    path = output or new_run_folder(spark, "shards")
    vocabulary = Vocabulary.load()
    layout = shards.write_training_shards(
        read_table(spark, data_dir, "documents"),
        path,
        key,
        vocabulary=vocabulary,
        end_id=vocabulary.size - 1,
        sequence_length=SEQUENCE_TOKENS,
    )
    checksums_df = shards.read_shards(spark, path).select(
        "slot", F.crc32("ids").alias("ids_crc32")
    )
    byte_offset = (F.col("slot") % layout.slots_per_shard * layout.stride).alias(
        "byte_offset"
    )
    slots_df = shards.read_index(spark, path).join(checksums_df, "slot")
    return slots_df.select(
        "slot",
        "shard",
        byte_offset,
        "sequence_id",
        "n_tokens",
        "doc_ids",
        "doc_tokens",
        "ids_crc32",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near-duplicates."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, return the top 10 other vectors by inner product after quantizing to 1/1024."""
    vectors_df = search.quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return search.top_k_search(
        vectors_df.filter(F.col("id") % 100 == 0), vectors_df, k=10
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with identical text, which is the record to keep when deduplicating."""
    marked_df = exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))
    return marked_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata and full payload size and digest."""
    path = output or new_run_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), path, min_revisit_bytes=100
    )
    payload_metrics = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    entries_df = materialize_as_table(
        warc.read_archives(spark, path)
        .withColumns(payload_metrics)
        .drop("payload", "url")
    )
    if gap := warc.get_quarantined_gaps(entries_df).first():
        raise OSError(f"an archive was damaged right after it was written: {gap}")
    return warc.resolve_revisits(entries_df, inherited=tuple(payload_metrics)).select(
        "page_id",
        *payload_metrics,
        "record_type",
        F.col("original_id").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training for evaluation."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions_df = language_id.identify_languages(
        documents_df, language_id.train_filters(documents_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible, and return each piece's placement."""
    return packing_list(read_table(spark, data_dir, "documents"))


def packing_list(documents: DataFrame) -> DataFrame:
    """Pack `documents` with the production settings, replacing each piece's token ids with a checksum."""
    pieces_df = packing.tokenize_into_pieces(
        documents, Vocabulary.load(), SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using a labeller trained on the pages' own markup."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = extraction.extract_main_text(
        pages_df, extraction.train_labeller(pages_df)
    )
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    copies_df = mixing.assign_copies(
        read_table(spark, data_dir, "documents"), TRAINING_MIX
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return copies_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
