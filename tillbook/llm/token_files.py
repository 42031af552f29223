"""Store a tokenized corpus in binary files that support random access to individual tokens.

Documents are range-partitioned by ``doc_id``, and each task writes one file of *segments*. A
segment is a sequence of little-endian 64-bit words:

    document count, null ID count (documents with null IDs come first)
    document IDs
    each document's start offset within the segment's tokens, then the final end offset
    the tokens, as a directly addressable code (:mod:`tillbook.llm.addressable_codes`)

The Parquet table ``index`` is written last. It has a row per segment: its ``file``, ``offset`` and
``size`` in bytes, its ``n_docs`` and ``n_tokens``, and ``start``, its token offset in the corpus.
Each task attempt writes to a unique file name, and only indexed files are read, so failed or
retried tasks cannot corrupt the output.
"""

from __future__ import annotations

import codecs
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, xxhash64
from tokenizers.models import BPE

from tillbook.llm import addressable_codes
from tillbook.llm.addressable_codes import WORD, AddressableCode
from tillbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    batch_by_size,
    expand_sequences,
)
from tillbook.llm.corpus import clean_text
from tillbook.llm.pretokens import byte_alphabet, pretokenize, read_tokenizer
from tillbook.llm.text import Texts, iter_text_slices
from tillbook.operators.ordering import rank_large_groups
from tillbook.session import materialize_as_table, add_package_to_workers
from tillbook.sources.files import HadoopFileSystem

SEGMENT_TOKENS = 1 << 20
BATCH_BYTES = 1 << 21
# A worker clears its cache of encoded pre-tokens once it exceeds this many bytes.
MEMORY_BYTES = 1 << 24

SEGMENT_SCHEMA = "file string, offset long, size long, n_docs long, n_tokens long"


@dataclass(frozen=True)
class Segment:
    """A block of documents, where ``doc_ids[i]`` spans tokens ``[bounds[i], bounds[i + 1])``."""

    doc_ids: pa.Int64Array
    bounds: np.ndarray
    tokens: AddressableCode

    @classmethod
    def open(cls, folder: str, file: str, offset: int, size: int) -> Segment:
        """Open a segment without Spark, using mmap for local files and range reads otherwise."""
        filesystem, root = _file_system(folder)
        with filesystem.open_input_file(f"{root}/{file}") as source:
            source.seek(offset)
            words = np.frombuffer(source.read_buffer(size), WORD)
        n_docs, n_null_ids = words[:2].tolist()
        ids, bounds, encoded_tokens = np.split(words[2:], [n_docs, 2 * n_docs + 1])
        doc_ids = pa.array(ids.view("<i8"), mask=np.arange(n_docs) < n_null_ids)
        return cls(doc_ids, bounds.view("<i8"), AddressableCode(encoded_tokens))


class TokenFiles:
    """Read and write token files in ``folder``, which must be accessible to Spark and PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        add_package_to_workers(spark)
        self.spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self.folder = self._files.qualified(folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str | None = None,
        end_id: int = 0,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> None:
        """Encode each row with the tokenizers library, append ``end_id``, and write in ID order.

        Null or empty text encodes to just ``end_id``. Null IDs sort first, and rows with duplicate
        IDs are ordered by text hash. The output folder must be empty or not yet exist.
        """
        if self._files.names(self.folder):
            raise FileExistsError(f"{self.folder} is not empty")
        self._files.make_folder(self.folder)
        spec = json.dumps(read_tokenizer(tokenizer_path))
        sort_keys = ("doc_id", xxhash64("text"))
        segments = materialize_as_table(
            docs.select(col("doc_id").cast("long"), clean_text())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(_write_file, self.folder, spec, end_id, segment_tokens),
                f"part long, {SEGMENT_SCHEMA}",
            )
        )
        rank_large_groups(
            segments, [], ["part", "offset"], sums=["n_tokens"]
        ).selectExpr(
            *segments.drop("part").columns, "running_n_tokens - n_tokens AS start"
        ).write.parquet(
            f"{self.folder}/index"
        )

    def index(self) -> DataFrame:
        reader = self.spark.read.schema(f"{SEGMENT_SCHEMA}, start long")
        return reader.parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``packed_ids`` (``<u4``) per document."""
        # Repartition explicitly: the index is tiny compared with the data it references.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.index()
            .repartition(num_partitions, "start")
            .mapInArrow(
                partial(_read_documents, self.folder),
                "doc_id long, start long, n_tokens long, packed_ids binary",
            )
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up ``token_id`` and ``doc_id`` for each distinct ``position`` within the corpus."""
        folder = self.folder
        schema = "position long, token_id long, doc_id long"
        first_bucket, last_bucket = (
            f"({bound}) div {SEGMENT_TOKENS}"
            for bound in ("start", "start + n_tokens - 1")
        )
        buckets_expr = f"sequence({first_bucket}, {last_bucket})"
        return (
            positions.selectExpr("bigint(position) AS position")
            .distinct()
            .withColumn("stretch", expr(f"position div {SEGMENT_TOKENS}"))
            .join(
                self.index().withColumn("stretch", explode(expr(buckets_expr))),
                "stretch",
            )
            .where("position >= start AND position < start + n_tokens")
            .groupBy("file", "offset", "size")
            .applyInArrow(lambda requests: _lookup_tokens(folder, requests), schema)
        )


class _PieceEncoder:
    """BPE encoder that caches token IDs per distinct pre-token to avoid repeated model calls."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        merges = list(map(tuple, config["model"]["merges"]))
        self._model = BPE(config["model"]["vocab"], merges, cache_capacity=0)
        self._alphabet = byte_alphabet()
        self._specials = {
            t["content"].encode(): [t["id"]] for t in config["added_tokens"]
        }
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if self._pieces.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        pretokens, sequence, bounds = pretokenize(texts, self._specials)
        # Build the hash table on this batch's pre-tokens (the smaller side) and probe with the cache.
        batch_indices = pc.index_in(self._pieces, pretokens).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pretokens), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        self._learn(pretokens.take(cache_misses))
        return expand_sequences(sequence, bounds, self._ids.take(cache_indices))

    def _learn(self, pretokens: pa.BinaryArray) -> None:
        ids, bounds = [], [0]
        for pretoken in pretokens.to_numpy(zero_copy_only=False):
            decoded, _ = codecs.charmap_decode(pretoken, "strict", self._alphabet)
            ids += [token.id for token in self._model.tokenize(decoded)]
            bounds.append(len(ids))
        self._pieces = pa.concat_arrays([self._pieces, pretokens])
        self._ids = pa.concat_arrays(
            [self._ids, to_list_array(np.array(ids, np.uint32), bounds)]
        )

    def _forget(self) -> None:
        self._pieces = pa.array(list(self._specials), pa.binary())
        self._ids = pa.array(list(self._specials.values()), pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def _get_cached_encoder(spec: str) -> _PieceEncoder:
    """Return one encoder per Python worker, so its pre-token cache is reused across tasks."""
    return _PieceEncoder(spec)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified path to a PyArrow filesystem and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write_file(
    folder: str,
    spec: str,
    end_id: int,
    segment_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = _get_cached_encoder(spec)
    partition_id = TaskContext.get().partitionId()

    def encode_slices() -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        slice_bytes = min(BATCH_BYTES, 2 * segment_tokens)
        for rows, texts in iter_text_slices(chain([first_batch], batches), slice_bytes):
            tokens, bounds = encoder.encode(texts)
            yield rows["doc_id"], np.diff(bounds) + 1, np.insert(
                tokens, bounds[1:], end_id
            )

    filesystem, root = _file_system(folder)
    file = f"part-{partition_id:05d}-{uuid.uuid4().hex}.dac"
    segments = []
    with filesystem.open_output_stream(f"{root}/{file}") as sink:
        for slices in batch_by_size(
            encode_slices(), segment_tokens, lambda slice_: len(slice_[2])
        ):
            ids, lengths, tokens = zip(*slices)
            ids, bounds = pa.concat_arrays(ids), lengths_to_bounds(
                np.concatenate(lengths)
            )
            header = np.concatenate(
                [[len(ids), ids.null_count], ids.fill_null(0).to_numpy(), bounds]
            )
            offset = sink.tell()
            sink.write(header.astype("<i8"))
            sink.write(addressable_codes.encode(np.concatenate(tokens)))
            location = {
                "part": partition_id,
                "file": file,
                "offset": offset,
                "size": sink.tell() - offset,
            }
            segments.append(
                location | {"n_docs": len(ids), "n_tokens": int(bounds[-1])}
            )
    yield pa.RecordBatch.from_pylist(segments)


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        segment = Segment.open(folder, entry["file"], entry["offset"], entry["size"])
        yield pa.record_batch(
            {
                "doc_id": segment.doc_ids,
                "start": entry["start"] + segment.bounds[:-1],
                "n_tokens": np.diff(segment.bounds),
                "packed_ids": to_binary_array(
                    segment.tokens.decode().astype("<u4"), 4 * segment.bounds
                ),
            }
        )


def _lookup_tokens(folder: str, requests: pa.Table) -> pa.Table:
    (entry,) = requests.slice(0, 1).to_pylist()
    segment = Segment.open(folder, entry["file"], entry["offset"], entry["size"])
    offsets = requests["position"].to_numpy() - entry["start"]
    return pa.table(
        {
            "position": requests["position"],
            "token_id": segment.tokens.at(offsets).astype(np.int64),
            "doc_id": segment.doc_ids.take(
                np.searchsorted(segment.bounds, offsets, "right") - 1
            ),
        }
    )
