"""The corpus operators over the tables of one folder.

Each function takes a session and a folder with the tables ``documents``,
``benchmark`` and ``embeddings``, applies an operator to the whole table and
returns one row per document (or per neighbour found)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder
from ..sources.tables import read_table
from .class_model import score_texts
from .decontamination import benchmark_passages
from .filter_audit import audit_filters, failed_filters
from .languages import predict_languages, typical_grams
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .repeated_lines import remove_repeated_lines
from .repeated_text import remove_repeated_text
from .sharding import even_tree, shard_documents
from .token_alignment import align_tokenizers
from .token_files import read_token_files, write_token_files
from .vocabularies import tokenizer_file
from .weak_labels import quality_scores


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of all sources that holds
    1.5 times the corpus, with no source taken more than twice."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and in 25 after growth."""
    shards = shard_documents(read_table(spark, folder, "documents"), even_tree(24), even_tree(25))
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of a similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), threshold=0.85)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark items that they repeat, the items as a digest."""
    found = benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How poor and how toxic each document is, and whether to keep it."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents;
    the others are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    found = predict_languages(docs, typical_grams(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under a class model of nine tenths of
    the documents; the others are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stays when text of earlier documents is cut,
    with a digest of the rest."""
    cut = remove_repeated_text(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that nearly repeat an earlier one."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source in every order, and how many good
    and toxic documents each step costs. A document counts as good or toxic if any
    of its labels says so."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(failed_filters(docs).join(labels, "doc_id", "left"), "ABCDE", "part",
                         {"good_lost": "good", "toxic_lost": "toxic"})


def documents_as_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the token files of the corpus, with a
    checksum of what the files hold."""
    files = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"), end=2)
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def aligned_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers meet in each document, the groups as a
    digest."""
    aligned = align_tokenizers(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
                          F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
