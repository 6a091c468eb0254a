"""Corpus preparation jobs over a folder of Parquet tables.

Each takes ``(spark, folder)`` and returns a DataFrame. ``documents`` (doc_id, text, lang, source),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label) are read as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import decontamination, language_id, near_dedup, quality_ranking, quality_rules, source_mixing
from tally.llm import source_divergence, substring_dedup, suffix_dedup, toxicity, vector_clusters, vector_dedup, warc
from tally.llm.storage import stored
from tally.session import run_folder
from tally.sources.tables import read_table

# Weights of the training mix: the largest source against all others, then languages. None stands for
# each language not listed, and for texts without one.
MIX_WEIGHTS = {"domain": {"crawl": 0.25, "curated": 0.75}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, None: 0.05}}


def mix_levels(docs: DataFrame) -> dict[str, Column]:
    """The tree that the training mix of ``docs`` is weighted over. The source with the most text is
    the crawl, all others are curated."""
    sizes = docs.where("source is not null").groupBy("source").agg(F.sum(F.octet_length("text")).alias("size"))
    largest = sizes.orderBy(F.desc_nulls_last("size"), "source").first()
    domain = F.when(F.col("source") == F.lit(largest.source if largest else None), "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads as revisits, and list the records as read
    back: page_id, payload_bytes, payload_digest, record_type, refers_to, url."""
    archives = run_folder(spark, "archives")
    written = stored(warc.write_archives(warc.page_records(read_table(spark, folder, "pages")), archives), "archive_list")
    return warc.read_archives(written, archives).select(
        warc.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"), F.col("target_uri").alias("url"),
    )


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with repeated paragraphs taken out: doc_id, text, n_paragraphs, n_removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.drop_repeated_paragraphs(docs)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the learned quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run reads, and in which epochs, to meet the target weights."""
    docs = read_table(spark, folder, "documents")
    mixed = source_mixing.mix_sources(docs, mix_levels(docs), MIX_WEIGHTS)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier one has: how much was removed and
    the SHA-256 of the rest."""
    left = suffix_dedup.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fifth is held out from learning."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold(5) == 0, F.lit(False)))
    prototypes = language_id.learn_prototypes(docs.where("not held_out"))
    return language_id.identify_language(docs.select("doc_id", "held_out", "text"), prototypes)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item found."""
    return decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), k=4)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of one quarter of the ids are held out."""
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    scores = quality_ranking.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities that a document is toxic, and that it is toxic and of low quality as well."""
    categories = {"toxic": F.col("toxic") == 1, "toxic_junk": (F.col("toxic") == 1) & (F.col("quality") == 0)}
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), categories)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors in 40 clusters, with exact distances to their centroids."""
    return vector_clusters.cluster_vectors(read_table(spark, folder, "embeddings"))
