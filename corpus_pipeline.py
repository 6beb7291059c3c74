"""Five-stage pipeline that turns raw documents into sampled token sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the
next stage's input, so no stage is recomputed and losing an executor only reruns that executor's tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from flatcast.llm import mixing
from flatcast.llm.boilerplate import drop_boilerplate_lines
from flatcast.llm.columns import pack_rows, unpack_rows
from flatcast.llm.segmentation import sample_segmentations
from flatcast.llm.simhash import drop_near_duplicates
from flatcast.llm.tables import read_corpus_table, read_severity_labels
from flatcast.llm.toxicity import SeverityModel
from flatcast.sources.workspace import new_workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and drop every document it classifies as toxic."""
    model = SeverityModel.fit(docs, read_severity_labels(spark, sf_dir))
    return unpack_rows(
        model.predict(pack_rows(docs, text=col("text"))).filter("NOT toxic")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, treating each source as a site, and recompute ``n_chars``."""
    cleaned = drop_boilerplate_lines(
        pack_rows(docs, text=col("text"), source=col("source")), "source"
    )
    return unpack_rows(
        cleaned.withColumn("n_chars", length("text").cast("bigint")), "text", "n_chars"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words, with weights cycling through 1, 2, 3."""
    packed = pack_rows(
        docs, doc_id=col("doc_id"), source=col("source"), text=col("text")
    )
    mix_plan = mixing.plan_mix(
        mixing.with_size_and_quality(packed).drop("text"), mixing.cyclic_weights(docs)
    )
    return unpack_rows(mixing.explode_copies(mix_plan))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings for each document in the mix."""
    return sample_segmentations(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output, read back from Parquet."""
    workspace = new_workspace(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{stage_name}")
        docs = spark.read.parquet(f"{workspace}/{stage_name}")
    return docs
