import hashlib
import re

import pytest

from tests.llm.corpus import make_df, random_text
from wellcycle.llm import frames
from wellcycle.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates

LONG_TEXT = random_text(100_000, 0)
TEXTS = [
    None,
    "",
    "",
    " ",
    "Abc",
    "aBC",
    "abc ",
    "É",
    "é",
    LONG_TEXT,
    LONG_TEXT.upper(),
    LONG_TEXT + ".",
]
TEXTS += [
    "a third of all rows" if i % 3 == 0 else random_text(3, i % 70) for i in range(300)
]
ROWS = [
    *enumerate(TEXTS, -3),
    (500, "twice"),
    (500, "twice"),
    (501, "abc"),
    (501, "under the same id"),
]


@pytest.mark.parametrize(
    "digest",
    [
        lambda content: hashlib.sha256(content).hexdigest(),
        lambda content: str(len(content) % 2),
    ],
)
def test_groups_by_content_despite_hash_collisions(spark, configure, digest):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 16})
    rows = [(doc_id, (text or "").encode().lower()) for doc_id, text in ROWS]
    expected = []
    for i, (doc_id, content) in enumerate(rows):
        group_ids = [
            other_id for other_id, other_content in rows if other_content == content
        ]
        is_kept = doc_id == max(group_ids) and rows.index((doc_id, content)) == i
        expected.append(
            (doc_id, max(group_ids), len(group_ids), is_kept, digest(content))
        )
    assert sorted(
        group_exact_duplicates(
            make_df(spark, [*ROWS, (None, "abc")]), 4, digest
        ).collect()
    ) == sorted(expected)


def test_deduplication_preserves_input_columns(spark):
    documents = make_df(
        spark, [(1, "A", "en"), (2, "a", "de"), (2, "a", "de"), (3, None, "fr")]
    )
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted(
        (row.doc_id, row.lang, row.digest) for row in deduplicated_df.collect()
    ) == [(2, "de", "extra"), (3, "fr", "extra")]


def test_content_shuffle_uses_salted_key(spark, monkeypatch):
    plans = {}
    original_materialize = frames.materialize

    def capture_plan(df, purpose, **options):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return original_materialize(df, purpose, **options)

    monkeypatch.setattr(frames, "materialize", capture_plan)
    group_exact_duplicates(make_df(spark, ROWS))
    content_plan = plans["salted-groups"].partition("MapInArrow")[0]
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", content_plan) == [
        ("digest", "salt")
    ]
