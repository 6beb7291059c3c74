"""End-to-end pipeline tests on a corpus that exercises every stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc

import corpus_pipeline
from flatcast.llm.segmentation import decode_pieces
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    collect_records,
    table,
    write_table,
)

FOOTER = "Subscribe to our letter"


def write_corpus(folder, rows, toxic_ids):
    documents = table(rows)
    documents = documents.append_column(
        "n_chars", pc.utf8_length(documents["text"]).cast(pa.int64())
    )
    for name in ("toxic", "size", "copies", "n_lines", "input_row"):
        documents = documents.append_column(
            name, pa.array(["extra"] * len(rows), pa.string())
        )
    labels = [(n, int(n in toxic_ids)) for n in range(min(len(rows), 120))]
    write_table(
        folder,
        "labels",
        table(labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})),
    )
    return write_table(folder, "documents", documents)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    toxic_ids = set(range(0, 200, 5))
    rows = [
        (
            n,
            f"{generate_text(n)}{' vuxwamp' * (n in toxic_ids)}\n{FOOTER}",
            "en",
            "cde"[n % 3],
        )
        for n in range(200)
    ]
    # Document 300 only becomes a duplicate of document 1 once document 1's footer is removed.
    rows += [(300, generate_text(1), "en", "c"), *make_edge_case_documents()]
    folder = write_corpus(tmp_path, rows, toxic_ids)

    docs, outputs = spark.read.parquet(f"{folder}/documents.parquet"), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        outputs.append(collect_records(docs))
    non_toxic, cleaned, deduplicated, mixed, encoded = (
        Counter(row["doc_id"] for row in output) for output in outputs
    )

    assert (
        non_toxic
        == cleaned
        == Counter(row[0] for row in rows if row[0] not in toxic_ids)
    )
    assert all(
        FOOTER not in row["text"] and row["n_chars"] == len(row["text"])
        for row in outputs[1]
        if row["text"]
    )
    assert cleaned - deduplicated == Counter([300, 9002, 9003, 9009])
    assert (
        set(mixed) <= set(deduplicated)
        and max(mixed.values()) > 1
        and set(encoded) == set(mixed)
    )
    assert all(
        row["toxic"] == row["size"] == row["copies"] == "extra" for row in outputs[3]
    )
    assert {row.text for row in decode_pieces(docs).select("text").collect()} == {
        row["text"] for row in outputs[3]
    }


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], set())).isEmpty()
