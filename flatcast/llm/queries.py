"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, xxhash64

from flatcast.llm import boilerplate, mixing, quality, simhash, warc
from flatcast.llm.embedding_dedup import find_near_duplicate_vectors
from flatcast.llm.language import LanguageModel
from flatcast.llm.segmentation import sample_segmentations
from flatcast.llm.sharding import HashRing, assign_shards
from flatcast.llm.tables import read_corpus_table, read_severity_labels
from flatcast.llm.toxicity import SeverityModel
from flatcast.sources.workspace import materialize, new_workspace

N_SHARDS = 8
N_FOLDS = 5
MIN_ARCHIVE_RANGES = 4


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its duplicate group, and whether it is retained."""
    return find_near_duplicate_vectors(read_corpus_table(spark, sf_dir, "embeddings"))


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, then read back and summarize each page.

    Even small archives are read in multiple ranges, so the round trip also verifies that they are splittable.
    """
    archive_dir = f"{new_workspace(spark)}/archives"
    warc.write_archives(read_corpus_table(spark, sf_dir, "pages"), archive_dir)
    return warc.summarize_archived_pages(
        warc.read_archives(spark, archive_dir, min_ranges=MIN_ARCHIVE_RANGES)
    )


def ring_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one.

    Identical texts share a hash ring key. A null text is treated as empty, giving size 1 and checksum 0.
    """
    text = coalesce("text", lit("")).cast("binary")
    documents = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("content"),
    )
    sharded = assign_shards(documents, "content", HashRing(N_SHARDS))
    balance_policy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_policy, "shard", "slot", grown_shard
    )


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with inclusion scores and a round-trip check."""
    return sample_segmentations(read_corpus_table(spark, sf_dir, "documents"))


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute text statistics per document, flagging fixed-rule failures and outliers by language and source."""
    statistics = quality.with_text_statistics(
        read_corpus_table(spark, sf_dir, "documents")
    )
    scored = quality.judge_quality(
        statistics.select("doc_id", "lang", "source", *quality.STATISTICS)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict each document's expected severity and toxicity classification."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = SeverityModel.fit(documents, read_severity_labels(spark, sf_dir))
    return model.predict(documents).drop("text")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and group near-duplicates at Hamming distance <= 2."""
    return simhash.find_near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    scored = mixing.with_size_and_quality(read_corpus_table(spark, sf_dir, "documents"))
    documents = materialize(scored.select("doc_id", "source", "size", "quality"))
    mix_plan = mixing.plan_mix(documents, mixing.cyclic_weights(documents))
    sampled_size = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training by a hash of their id."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
    model = LanguageModel.fit(documents.filter(~held_out))
    return model.predict(
        documents.select("doc_id", held_out.alias("held_out"), "text")
    ).drop("text")


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's visible text, removing lines that repeat on more than 5% of its host's pages."""
    host = boilerplate.host("url").alias("host")
    text = boilerplate.shown_lines("html").alias("text")
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", host, text)
    return boilerplate.drop_boilerplate_lines(pages, "host")
