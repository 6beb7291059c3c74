"""Jobs that run the corpus operators from Parquet input paths to output paths. No job overwrites an existing table."""

from pyspark.sql import DataFrame, SparkSession

from flatcast.functions.draws import DEFAULT_SEED
from flatcast.llm import (
    boilerplate,
    language,
    mixing,
    quality,
    segmentation,
    simhash,
    warc,
)
from flatcast.llm.embedding_dedup import SearchSettings, find_near_duplicate_vectors
from flatcast.llm.sharding import HashRing, assign_shards
from flatcast.llm.toxicity import SeverityModel, TrainingSettings


def write_warc(
    spark: SparkSession, pages_path: str, archives_path: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write pages to a new directory as gzipped WARC, storing duplicate payloads as revisit records."""
    return warc.write_archives(
        spark.read.parquet(pages_path), archives_path, min_revisit_bytes
    )


def read_warc(spark: SparkSession, archives_path: str, output_path: str) -> None:
    """Convert gzipped WARC archives to Parquet, one row per record."""
    warc.read_archives(spark, archives_path).write.parquet(output_path)


def resolve_revisits(spark: SparkSession, records_path: str, output_path: str) -> None:
    """Write the records from ``read_warc`` with each revisit resolved to the payload it references."""
    warc.resolve_revisits(spark.read.parquet(records_path)).write.parquet(output_path)


def identify_languages(
    spark: SparkSession,
    documents_path: str,
    labelled_path: str,
    output_path: str,
    model_path: str | None = None,
    sample_rows: int = language.SAMPLE_ROWS,
) -> None:
    """Train a language classifier on labelled documents and write the input documents with their predicted language."""
    model = language.LanguageModel.fit(
        spark.read.parquet(labelled_path), model_path, sample_rows
    )
    model.predict(spark.read.parquet(documents_path)).write.parquet(output_path)


def judge_quality(
    spark: SparkSession,
    documents_path: str,
    output_path: str,
    kept_share: float = quality.INLIER_QUANTILE,
) -> None:
    """Write each document's text statistics and whether it is an inlier for its language and source."""
    statistics = quality.with_text_statistics(spark.read.parquet(documents_path)).drop(
        "text"
    )
    quality.judge_quality(statistics, kept_share=kept_share).write.parquet(output_path)


def grade_toxicity(
    spark: SparkSession,
    documents_path: str,
    labels_path: str,
    output_path: str,
    grade_column: str = "grade",
    rows_per_grade: int = TrainingSettings.rows_per_grade,
) -> None:
    """Train a severity model on the labelled documents and write all documents with their predicted severity."""
    documents = spark.read.parquet(documents_path)
    labels = (
        spark.read.parquet(labels_path)
        .select("doc_id", grade_column)
        .toDF("doc_id", "grade")
    )
    model = SeverityModel.fit(documents, labels, TrainingSettings(rows_per_grade))
    model.predict(documents).write.parquet(output_path)


def drop_boilerplate(
    spark: SparkSession,
    documents_path: str,
    output_path: str,
    site_column: str = "source",
    max_ratio: float = boilerplate.MAX_RATIO,
    min_pages: int = boilerplate.MIN_PAGES,
) -> None:
    """Remove lines that repeat on too many pages of the same site and write the cleaned documents."""
    documents = spark.read.parquet(documents_path)
    boilerplate.drop_boilerplate_lines(
        documents, site_column, max_ratio, min_pages
    ).write.parquet(output_path)


def drop_near_duplicates(
    spark: SparkSession,
    documents_path: str,
    output_path: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> None:
    """Deduplicate with SimHash and write the first document of each near-duplicate group."""
    documents = spark.read.parquet(documents_path)
    simhash.drop_near_duplicates(documents, shingle_words, max_distance).write.parquet(
        output_path
    )


def group_embeddings(
    spark: SparkSession,
    embeddings_path: str,
    output_path: str,
    threshold: float = SearchSettings.threshold,
    min_recall: float = SearchSettings.min_recall,
    shard_rows: int = SearchSettings.shard_rows,
) -> None:
    """Group near-duplicate vectors by cosine similarity and write each vector's group and match count."""
    settings = SearchSettings(threshold, min_recall, shard_rows)
    find_near_duplicate_vectors(
        spark.read.parquet(embeddings_path), settings
    ).write.parquet(output_path)


def mix_sources(
    spark: SparkSession,
    documents_path: str,
    weights_path: str,
    output_path: str,
    budget_share: float = 1.0,
    max_epochs: int = mixing.MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write a data mix that allocates the word budget according to a table of ``source`` and ``weight``."""
    documents = mixing.with_size_and_quality(spark.read.parquet(documents_path))
    plan_df = mixing.plan_mix(
        documents, spark.read.parquet(weights_path), budget_share, max_epochs, seed
    )
    mixing.explode_copies(plan_df).write.parquet(output_path)


def encode(
    spark: SparkSession,
    documents_path: str,
    output_path: str,
    model_path: str | None = None,
    samples: int = segmentation.DEFAULT_N_SAMPLES,
    sharpness: float = segmentation.DEFAULT_ALPHA,
    seed: int = DEFAULT_SEED,
) -> None:
    """Sample and write distinct SentencePiece encodings of each document."""
    documents = spark.read.parquet(documents_path)
    segmentation.sample_segmentations(
        documents, model_path, samples, sharpness, seed
    ).write.parquet(output_path)


def decode(
    spark: SparkSession,
    encoded_path: str,
    output_path: str,
    model_path: str | None = None,
) -> None:
    """Write SentencePiece-encoded rows with their decoded text."""
    segmentation.decode_pieces(
        spark.read.parquet(encoded_path), model_path
    ).write.parquet(output_path)


def write_shards(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    shards: int,
    key_column: str = "doc_id",
    slack: float = 0.0,
) -> None:
    """Write a table partitioned by shard, balanced by consistent hashing with bounded loads."""
    sharded_df = assign_shards(
        spark.read.parquet(table_path), key_column, HashRing(shards, slack=slack)
    )
    sharded_df.write.parquet(output_path, partitionBy="shard")


JOBS = (
    write_warc,
    read_warc,
    resolve_revisits,
    identify_languages,
    judge_quality,
    grade_toxicity,
    drop_boilerplate,
    drop_near_duplicates,
    group_embeddings,
    mix_sources,
    encode,
    decode,
    write_shards,
)
