"""Store a tokenized corpus as a single stream of token ids, with random access by position.

A token folder contains two Parquet tables, both written through Spark's commit protocol:

``segments``
    Batches of whole documents, a few hundred thousand tokens each. A row holds the token ids
    encoded as `addressable_codes` levels, the ``doc_ids`` and ``lengths`` of its documents, and
    its ``offset`` within a ``part``.
``parts``
    One row per write task, with the start position of its part in the stream. This table is
    written last, so its presence marks the folder as complete.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticketgrid.llm import addressable_codes as codes
from ticketgrid.llm.kernels import map_slices, prepare_workers, sanitize_text
from ticketgrid.llm.pieces import (
    PieceCache,
    lengths_to_offsets,
    split_pieces,
    from_raw_bytes,
    to_raw_bytes,
)
from ticketgrid.llm.vocabularies import make_word_splitter

_SEGMENT_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "levels array<struct<bits: int, size: bigint, chunks: binary, bitmap: binary, ranks: binary>>"
)
_LEVEL_TYPE = pa.struct(
    zip(codes.Level._fields, [pa.int32(), pa.int64(), *[pa.binary()] * 3])
)
_PART_SCHEMA = "part int, part_start bigint"

# Rows are about 1 MB each and already compact. Small row groups limit reader memory usage.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
# Positions are matched to segments with an equi-join on blocks of 2 ** 18 tokens.
_POSITION_BLOCK_BITS = 18
_PIECES_PER_CALL = 128


class _LibraryEncoder:
    """Wrapper around ``tokenizers`` that encodes and caches independent pieces of text."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._find_cuts = make_word_splitter(tokenizer_json)
        self._memo = PieceCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as little-endian 32-bit integers."""
        pieces = split_pieces(texts, self._find_cuts)
        return pieces.concatenate(self._memo(pieces.distinct))

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for batch in batched(pieces, _PIECES_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed_ids = struct.pack(f"<{len(encoding)}I", *encoding.ids)
            byte_offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            yield from (packed_ids[start:end] for start, end in pairwise(byte_offsets))


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: bytes) -> _LibraryEncoder:
    return _LibraryEncoder(tokenizer_json)


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: bytes,
    end_id: int,
    chunk_bits: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    encoder, offset = _get_encoder(tokenizer_json), 0
    for docs in batches:
        data, byte_offsets = to_raw_bytes(encoder.encode(docs["text"]))
        token_ids = np.insert(data.view("<u4"), byte_offsets[1:] // 4, end_id)
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "n_tokens": [len(token_ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "lengths": [np.diff(byte_offsets) // 4 + 1],
                "levels": pa.array(
                    [codes.encode(token_ids, chunk_bits)], pa.list_(_LEVEL_TYPE)
                ),
            }
        )
        offset += len(token_ids)


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[codes.Level]]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (segment,) = batch.slice(row_index, 1).to_pylist()
            yield segment, [codes.Level(**level) for level in segment["levels"]]


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, levels in _iter_segments(batches):
        offsets = lengths_to_offsets(segment["lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": from_raw_bytes(
                    codes.decode(levels), 4 * offsets, pa.binary()
                ),
            }
        )


def _read_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, levels in _iter_segments(batches):
        positions = np.array(segment["positions"], dtype=np.int64)
        token_ids = codes.access(levels, positions - segment["start"])
        yield pa.record_batch({"position": positions, "token_id": token_ids})


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a folder of token files."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_json: bytes,
        end_id: int = 0,
        chunk_bits: Sequence[int] = codes.CHUNK_BITS,
    ) -> Self:
        """Tokenize each text in full, append `end_id`, and write in ascending ``doc_id`` order.

        A null or empty text is encoded as just `end_id`. Null document ids sort first. Rows with
        duplicate ids are all written, ordered deterministically by text hash. The folder must not
        already contain token files.
        """
        codes.validate_chunk_bits(chunk_bits)
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        # Sort before encoding: the sort samples its input, which would run the encoding twice.
        sorted_texts = texts.orderBy("doc_id", F.xxhash64("text"))
        encode_partition = partial(
            _encode_segments,
            tokenizer_json=tokenizer_json,
            end_id=end_id,
            chunk_bits=chunk_bits,
        )
        segments = map_slices(sorted_texts, encode_partition, _SEGMENT_SCHEMA)
        segments.write.options(**_WRITE_OPTIONS).parquet(f"{folder}/segments")

        files = cls(docs.sparkSession, folder)
        written_segments = files._table("segments", _SEGMENT_SCHEMA)
        part_sizes = written_segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
        # One row per task: small enough for an unpartitioned window, and to broadcast on read.
        part_start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{folder}/parts"
        )
        return files

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _segments(self) -> DataFrame:
        prepare_workers()
        parts = F.broadcast(self._table("parts", _PART_SCHEMA))
        segments = self._table("segments", _SEGMENT_SCHEMA).join(parts, "part")
        return segments.withColumn("start", F.col("part_start") + F.col("offset"))

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``token_ids``.

        Token ids include the end id and are packed as little-endian unsigned 32-bit integers.
        """
        segments = self._segments().select("start", "doc_ids", "lengths", "levels")
        schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
        return segments.mapInArrow(_read_documents, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, dropping any out of range.

        Segments are not decoded: each token costs one chunk read and one rank query per level.
        """
        segments = self._segments()
        position = F.col("position")
        last_position = F.col("start") + F.col("n_tokens") - 1
        block_ids = F.sequence(
            *[
                F.shiftright(bound, _POSITION_BLOCK_BITS)
                for bound in (F.col("start"), last_position)
            ]
        )
        segment_blocks = segments.withColumn("stretch", F.explode(block_ids))
        block_index = segment_blocks.select(
            "stretch", "start", last_position.alias("last")
        )
        matched_positions = (
            positions.select(position.cast("long"))
            .distinct()
            .join(
                block_index,
                F.shiftright(position, _POSITION_BLOCK_BITS) == F.col("stretch"),
            )
            .filter(position.between(F.col("start"), F.col("last")))
        )
        positions_by_segment = matched_positions.groupBy("start").agg(
            F.collect_list(position).alias("positions")
        )
        matched_segments = segments.select("start", "levels").join(
            positions_by_segment, "start"
        )
        return matched_segments.mapInArrow(
            _read_positions, "position bigint, token_id bigint"
        )
