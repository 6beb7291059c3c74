"""Helpers for building small test corpora. All texts, addresses and insults in these tests are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "grade": pa.int32()})

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it".split(),
    "de": "sch ein ung ber ge ich lich keit ver zu au tz ü ö ß pf".split(),
    "fr": "eau ou é ai re le ment que oi eux è ç tion ier".split(),
    "ru": "ст но то на ен ов ни ра во ко ли пр".split(),
}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "input_row node root key label site lines point arc position pool verdict count identity words".split()


def generate_text(seed, n_words=80, lang="en"):
    """Generate seeded random words from the given language's syllables."""
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return rows covering nulls in every column, empty, blank, long and non-ASCII texts, and duplicate rows and ids."""
    return [
        (9001, None, "en", "a"),
        (9002, "", None, None),
        (9003, " \t\n\v\f\r ", "en", ""),
        (9004, "one", "en", "a"),
        (9005, "Two  WORDS", "de", "É"),
        (9006, "日本語のテキスト 🙂 ▁mark no-break \u0000 ǅ İ", None, "b"),
        (9007, generate_text("long", 30_000), "en", "b"),
        (9008, "x" * 3_000, "en", None),
        (None, generate_text("no id"), "en", "a"),
        (9009, generate_text("twice"), "en", "a"),
        (9009, generate_text("twice"), "en", "a"),
        (9009, generate_text("same id"), "fr", "b"),
        (-5, "12 34 ... !!", "en", "a"),
    ]


def table(rows, schema=DOCUMENT_SCHEMA):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a repartitioned DataFrame from tuples in schema order, with extra columns to test name collisions."""
    arrow_table = table(rows, schema)
    for name in [*CONFLICTING_COLUMNS, "odd.name"]:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def assert_extra_columns_preserved(records):
    assert all(
        record[name] == "extra"
        for record in records
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def write_table(folder, name, arrow_table):
    pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def get_component_min_ids(ids, edges):
    """Return the minimum non-null id in each node's connected component. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
