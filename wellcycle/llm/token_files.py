"""Binary token files for training: one concatenated array of token ids with Elias-Fano encoded document offsets.

The array is split into shards, each stored as three files in ``<folder>/shards``:

- ``NAME.ids``: raw token ids as little-endian unsigned 16-bit integers, or 32-bit for larger vocabularies;
- ``NAME.bounds``: each document's start offset, plus the final end offset (``elias_fano.EliasFano``);
- ``NAME.docs``: document ids as delta-encoded, zlib-compressed little-endian 64-bit integers.

``<folder>/manifest`` is a Parquet table listing the shards and the global index of each shard's first document and
first token. It is written last and only lists files from successful task attempts. Executors access the folder through
``pyarrow.fs``, so a ``file:`` folder must be on a shared mount.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wellcycle.files import HadoopFileSystem
from wellcycle.llm.batches import lengths_to_offsets, iter_chunks
from wellcycle.llm.elias_fano import EliasFano
from wellcycle.llm.frames import select_document_texts, stage, with_prefix_sums
from wellcycle.llm.token_encoder import TokenEncoder
from wellcycle.scratch import scratch_scope

TOKENS_PER_SHARD = 1 << 27
DOCUMENTS_PER_SHARD = 1 << 20
DOCUMENTS_PER_READ = 256
# Runs that share a name prefix of this length (1,000 tasks or 100 part files) form one bucket for the prefix sums.
RUN_PREFIX_LENGTH = 11
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    order: Sequence[Column | str] | None = ("doc_id",),
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new folder, sorted by ``order``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. A null or empty text is encoded as just ``end_id``.
    Rows with a null id are skipped, duplicate rows are kept, and ties in ``order`` are broken by id and then by text.
    The writer rolls over to a new shard after reaching ``shard_tokens``; documents are never split across shards. Extra
    columns are not read, and empty input produces an empty manifest.

    With ``order=None``, file-backed input keeps its storage order, which avoids shuffling the texts. Any other input is
    sorted by id.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError("the end id must fit into 31 bits")
    spark = documents.sparkSession
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else 4
    )
    tokenizer_bc = spark.sparkContext.broadcast({"definition": definition})

    def write_partition(batches):
        # Workers keep broadcast values between tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TokenEncoder(
                tokenizer_bc.value["definition"]
            )
        encoder = tokenizer_bc.value["encoder"]
        partition_id = TaskContext.get().partitionId()
        writer = None
        shard_idx = 0
        for run, chunks in groupby(
            _iter_run_chunks(batches), lambda chunk: chunk["run"][0].as_py()
        ):
            for chunk in chunks:
                ids, offsets = encoder.encode(chunk["text"])
                writer = writer or _ShardWriter(
                    folder, run, partition_id, shard_idx, id_bytes
                )
                writer.add(
                    chunk["doc_id"].to_numpy(),
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
                if (
                    writer.n_tokens >= shard_tokens
                    or writer.n_documents >= DOCUMENTS_PER_SHARD
                ):
                    yield writer.close()
                    writer, shard_idx = None, shard_idx + 1
            if writer:
                yield writer.close()
                writer, shard_idx = None, shard_idx + 1

    runs_df = (
        _assign_file_split_runs(documents)
        if order is None
        else _assign_sorted_runs(documents, order)
    )
    with scratch_scope(spark):
        schema = "run string, number long, name string, id_bytes long, n_documents long, n_tokens long"
        shards_df = stage(runs_df.mapInArrow(write_partition, schema), "token-shards")
        sum_cols = {
            "first_document": F.col("n_documents"),
            "first_token": F.col("n_tokens"),
        }
        manifest_df = with_prefix_sums(
            shards_df,
            sum_cols,
            F.substring("run", 1, RUN_PREFIX_LENGTH),
            ["run", "number", "name"],
        )
        manifest_df.drop("run", "number").write.parquet(f"{folder}/manifest")


def _assign_sorted_runs(
    documents: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``run``, with one run per sorted range partition, named to sort in that order."""
    sort_cols = [f"key_{i}" for i in range(len(order))]
    texts_df = select_document_texts(documents, *order).toDF(
        "doc_id", "text", *sort_cols
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_cols, "doc_id")
        .sortWithinPartitions(*sort_cols, "doc_id", "text")
        .drop(*sort_cols)
    )
    return sorted_df.withColumn(
        "run", _zero_pad(F.spark_partition_id(), RUN_PREFIX_LENGTH + 3)
    )


def _assign_file_split_runs(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``run``, with one run per input file split.

    Shorter file names sort first, since part numbers can exceed 99999.
    """
    try:
        metadata = documents.metadataColumn("_metadata")
        file_key = (
            _zero_pad(F.length(metadata["file_name"]), 3),
            metadata["file_name"],
        )
        return select_document_texts(
            documents,
            F.concat(*file_key, _zero_pad(metadata["file_block_start"], 19)).alias(
                "run"
            ),
        )
    except AnalysisException:
        return _assign_sorted_runs(documents, ["doc_id"])


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _iter_run_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = [0, *pc.run_end_encode(batch["run"]).run_ends.to_pylist()]
        yield from iter_chunks(
            batch.slice(start, end - start) for start, end in pairwise(offsets)
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``position`` (document index), ``start`` (token offset) and ``ids``.

    ``ids`` includes the trailing end id. It is an array or, if ``packed``, little-endian uint32 values as bytes.
    """
    folder = HadoopFileSystem(spark, folder).qualified(folder)

    def read_partition(batches):
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = TokenShard(folder, entry["name"], entry["id_bytes"])
            for first_doc in range(0, entry["n_documents"], DOCUMENTS_PER_READ):
                count = min(DOCUMENTS_PER_READ, entry["n_documents"] - first_doc)
                ids, offsets = shard.read(first_doc, count)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[first_doc : first_doc + count],
                        "position": entry["first_document"]
                        + np.arange(first_doc, first_doc + count),
                        "start": entry["first_token"] + offsets[:-1],
                        "ids": _to_binary_array(ids, offsets - offsets[0], packed),
                    }
                )

    schema = f"doc_id long, position long, start long, ids {'binary' if packed else 'array<int>'}"
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        spark.read.parquet(f"{folder}/manifest")
        .repartition(n_partitions)
        .mapInArrow(read_partition, schema)
    )


class TokenShard:
    """Random-access reader for one shard in the manifest, intended for training data loaders."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        self.files, self.path = _resolve_shard_path(folder, name)
        self.id_type = np.dtype(f"<u{id_bytes}")
        with self.files.open_input_file(f"{self.path}.bounds") as file:
            self.bounds = EliasFano.from_bytes(file.read())
        with self.files.open_input_file(f"{self.path}.docs") as file:
            self.doc_ids = np.frombuffer(zlib.decompress(file.read()), "<i8").cumsum()

    def read(self, first_doc: int, count: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``count`` documents starting at index ``first_doc``, and their in-shard offsets."""
        offsets = self.bounds.select(first_doc, count + 1)
        start, stop = (
            int(offset) * self.id_type.itemsize for offset in offsets[[0, -1]]
        )
        with self.files.open_input_file(f"{self.path}.ids") as file:
            data = file.read_at(stop - start, start)
        if len(data) != stop - start:
            raise OSError(f"{self.path}.ids is shorter than its boundaries say")
        return np.frombuffer(data, self.id_type), offsets


class _ShardWriter:
    """Streams token ids to a new shard. Shard names are unique, so task attempts never overwrite each other's files."""

    def __init__(
        self, folder: str, run: str, partition_id: int, number: int, id_bytes: int
    ):
        name = f"{partition_id:06d}-{number:04d}-{uuid.uuid4().hex}"
        self.entry = {"run": run, "number": number, "name": name, "id_bytes": id_bytes}
        self.files, self.path = _resolve_shard_path(folder, name)
        self.files.create_dir(self.path.rpartition("/")[0])
        self.stream = self.files.open_output_stream(f"{self.path}.ids")
        self.doc_ids = []
        self.lengths = []
        self.n_documents = 0
        self.n_tokens = 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.stream.write(ids.astype(f"<u{self.entry['id_bytes']}"))
        self.doc_ids.append(doc_ids.copy())
        self.lengths.append(lengths)
        self.n_documents += len(doc_ids)
        self.n_tokens += len(ids)

    def close(self) -> pa.RecordBatch:
        """Finalize the shard's three files and return its manifest row."""
        self.stream.close()
        with self.files.open_output_stream(f"{self.path}.bounds") as file:
            file.write(
                EliasFano.encode(
                    lengths_to_offsets(np.concatenate(self.lengths))
                ).to_bytes()
            )
        with self.files.open_output_stream(f"{self.path}.docs") as file:
            file.write(
                zlib.compress(
                    np.diff(np.concatenate(self.doc_ids), prepend=0)
                    .astype("<i8")
                    .tobytes()
                )
            )
        return pa.RecordBatch.from_pylist(
            [self.entry | {"n_documents": self.n_documents, "n_tokens": self.n_tokens}]
        )


def _resolve_shard_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    # Hadoop paths are not percent-encoded, so they cannot be used directly as URIs.
    if folder.startswith(("file:", "/")):
        filesystem = fs.LocalFileSystem()
        path = folder.removeprefix("file:")
    else:
        scheme, _, rest = folder.partition(":")
        filesystem, path = fs.FileSystem.from_uri(
            f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        )
    return filesystem, f"{path}/shards/{name}"


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.astype(np.int32)
        )
    byte_offsets = pa.array(4 * offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(ids.astype("<u4"))],
    )
