import json
import math
import shutil
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_df, random_text, table
from wellcycle.llm import frames, token_encoder, token_files
from wellcycle.llm.elias_fano import EliasFano
from wellcycle.llm.token_encoder import TokenEncoder, encodes_words_independently
from wellcycle.llm.token_files import TokenShard, read_token_files, write_token_files

EDGE_CASE_FRAGMENTS = [
    *"aZ.,' \n\t\x0b\x1c\x85\xa0\x00éΣİß1-́",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "漢",
    "🙂",
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 700, 1 << 40]), min_size=1, max_size=30),
    st.integers(1, 40),
    st.data(),
)
def test_elias_fano_selects_any_offset_range(gaps, repeats, data):
    values = list(accumulate(gaps * repeats))
    encoded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    start = data.draw(st.integers(0, len(values) - 1))
    count = data.draw(st.integers(1, len(values) - start))
    assert encoded.select(start, count).tolist() == values[start : start + count]
    assert encoded.select(0, len(values)).tolist() == values


def test_elias_fano_size_is_near_optimal():
    values = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    data = EliasFano.encode(values).to_bytes()
    assert 8 * len(data) / len(values) < math.log2(values[-1] / len(values)) + 2.2
    with pytest.raises(IndexError):
        EliasFano.from_bytes(data).select(len(values))
    with pytest.raises(ValueError, match="whole"):
        EliasFano.from_bytes(data[:-1])


@pytest.fixture(
    scope="module", params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def encoder(request, tokenizer_dir):
    filename, by_word = request.param
    instance = TokenEncoder(Path(tokenizer_dir, filename).read_text(encoding="utf-8"))
    assert instance.by_word == by_word
    return instance


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_tokenizers_library(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    "change",
    [
        {
            "normalizer": {
                "type": "Replace",
                "pattern": {"String": "new york"},
                "content": "nyc",
            }
        },
        {"pre_tokenizer": None},
        {"pre_tokenizer": {"type": "WhitespaceSplit"}},
        {"added_tokens": [{"content": "<two words>"}]},
        {"model": {"type": "BPE", "dropout": 0.1}},
    ],
)
def test_steps_that_may_cross_word_boundaries_disable_per_word_encoding(
    tokenizer_dir, change
):
    definition = json.loads(
        Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    )
    assert encodes_words_independently(definition) and not encodes_words_independently(
        definition | change
    )


def test_word_cache_is_bounded(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(token_encoder, "REMEMBERED_WORDS", 100)
    encoder = TokenEncoder(
        Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8")
    )
    text = random_text(2000, 0)
    for _ in range(2):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == encoder.tokenizer.encode(text).ids
        )
    assert len(encoder.known) == 100


def test_token_files_round_trip(spark, configure, tokenizer_dir, tmp_path):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
            "spark.sql.adaptive.enabled": False,
        }
    )
    rows = [(i * 7919 % 1500, random_text(i % 9, i, "fr")) for i in range(1500)]
    rows += [
        (-(1 << 63), None),
        ((1 << 63) - 1, ""),
        (2000, random_text(100_000, 0)),
        (2001, "b"),
        (2001, "a"),
        (2001, "a"),
    ]
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    folder = tmp_path / "token files"
    write_token_files(
        make_df(spark, [*rows, (None, "no id")]),
        str(folder),
        tokenizer_path,
        end_id=1,
        shard_tokens=5000,
    )
    shards = spark.read.parquet(f"{folder}/manifest").orderBy("first_token").collect()
    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(
        folder / f"shards/{shards[0].name}.ids", folder / "shards/000000-0000-lost.ids"
    )

    tokenizer, rows = Tokenizer.from_file(tokenizer_path), sorted(
        (doc_id, text or "") for doc_id, text in rows
    )
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for _, text in rows
    ]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        range(len(rows)),
        accumulate(map(len, ids), initial=0),
        ids,
    )
    assert sorted(read_token_files(spark, str(folder)).collect()) == list(expected)
    assert len(shards) > 3
    token_bytes = b"".join(
        (folder / f"shards/{shard.name}.ids").read_bytes() for shard in shards
    )
    assert token_bytes == np.concatenate(ids).astype("<u2").tobytes()
    assert (
        TokenShard(str(folder), shards[1].name, 2).read(5)[0].tolist()
        == ids[shards[1].first_document + 5]
    )


def test_custom_sort_order_and_token_ids_above_uint16(spark, tokenizer_dir, tmp_path):
    documents_df = make_df(spark, [(1, "", "fr"), (2, "", None), (3, "", "de")])
    write_token_files(
        documents_df,
        str(tmp_path),
        f"{tokenizer_dir}/byte_bpe_50k.json",
        end_id=70_000,
        order=["lang"],
    )
    actual = (
        read_token_files(spark, str(tmp_path))
        .orderBy("position")
        .select("doc_id", "ids")
        .collect()
    )
    assert actual == [(2, [70_000]), (3, [70_000]), (1, [70_000])]


def test_preserves_stored_row_order_without_shuffle(
    spark, configure, tokenizer_dir, tmp_path, monkeypatch, capsys
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 20_000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    rows = [(i * 7919 % 900, random_text(i % 40, i) or None) for i in range(900)]
    materialize = frames.materialize
    (input_dir := tmp_path / "stored").mkdir()
    parts = (
        ("00007", 0, 3),
        ("00008", 3, 3),
        ("00200", 3, 9),
        ("99999", 9, 890),
        ("100000", 890, 900),
    )
    for part, start, end in parts:
        pq.write_table(
            table(rows[start:end]),
            input_dir / f"part-{part}.parquet",
            row_group_size=50,
        )
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df, *args, **kwargs: df.explain() or materialize(df, *args, **kwargs),
    )
    documents_df = spark.read.parquet(str(input_dir))
    folder = str(tmp_path / "tokens")
    write_token_files(
        documents_df, folder, f"{tokenizer_dir}/word_bpe_49k.json", end_id=1, order=None
    )
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan

    actual = read_token_files(spark, folder).orderBy("position").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) for row in actual[:-1]), initial=0)
    )
    assert spark.read.parquet(f"{folder}/manifest").count() > 5


def test_object_store_paths_resolve_to_arrow_compatible_uris(monkeypatch):
    # Stub the Arrow filesystem; the bucket is fictitious.
    fs_stub = SimpleNamespace(
        FileSystem=SimpleNamespace(from_uri=lambda uri: (uri, "path"))
    )
    monkeypatch.setattr(token_files, "fs", fs_stub)
    assert token_files._resolve_shard_path("s3a://example/my tokens", "a") == (
        "s3://example/my%20tokens",
        "path/shards/a",
    )
    assert (
        token_files._resolve_shard_path("hdfs://example:8020/tokens", "a")[0]
        == "hdfs://example:8020/tokens"
    )
