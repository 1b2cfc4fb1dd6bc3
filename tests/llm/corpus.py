"""Builders for small test corpora. All words, pages and toxic content are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": ("th", "er", "ing", "ou", "wh", "ly", "ed", "sh", "ble", "and"),
    "de": ("sch", "ein", "ung", "keit", "ü", "ß", "pf", "tz", "ver", "lich"),
    "fr": ("é", "eau", "oi", "ment", "eux", "ç", "elle", "è", "ai", "ier"),
    "ru": ("ов", "ст", "ни", "ра", "ый", "ко", "ще", "ль", "по", "жа"),
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "toxic": pa.int32(), "quality": pa.int32()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "count",
    "digest",
    "position",
    "document",
    "found",
    "row",
    "lot",
    "key_0",
    "lines",
    "a.b",
)


def random_words(count, seed, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def random_text(count, seed, lang="en"):
    return " ".join(random_words(count, seed, lang))


def apply_random_edits(text, n_edits, seed):
    """Return the text with words randomly replaced, deleted or inserted."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(tokens))
        tokens[start : start + rng.randint(0, 2)] = rng.choices(
            ("x", "y", "z"), k=rng.randint(0, 2)
        )
    return " ".join(tokens)


def table(rows, schema=DOCUMENTS_SCHEMA):
    """Build an Arrow table from tuples, padding rows shorter than the schema with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from the rows, appending ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    arrow_table = table(rows, schema)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def write_corpus_tables(
    folder, documents=(), pages=(), labels=(), benchmark=(), embeddings=()
):
    rows_by_table = dict(
        documents=documents,
        pages=pages,
        labels=labels,
        benchmark=benchmark,
        embeddings=embeddings,
    )
    for (name, rows), schema in zip(
        rows_by_table.items(),
        (
            DOCUMENTS_SCHEMA,
            PAGES_SCHEMA,
            LABELS_SCHEMA,
            BENCHMARK_SCHEMA,
            EMBEDDINGS_SCHEMA,
        ),
    ):
        pq.write_table(table(rows, schema), folder / f"{name}.parquet")
    return str(folder)
