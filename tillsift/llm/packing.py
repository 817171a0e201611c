"""Pack tokenized documents into training sequences using harmonic bin packing.

The algorithm is from Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (JACM 1985). A piece longer than 1/(k+1)
and at most 1/k of the capacity is in size class k, whose bins hold exactly k pieces. The shortest pieces form a final
class that is packed with next-fit. Bins do not depend on other documents, so each task packs independently.

Packing whole documents could leave up to half of a sequence as padding. To avoid this, a document that underfills its
slot is split: the first piece exactly fills a slot of the next class, and the remainder is reclassified.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsift.llm.batches import prepare_python_tasks, to_record_batches
from tillsift.llm.rows import decodable_text
from tillsift.llm.tokens import TOKEN_ID_DTYPE, borrowed_encoder

_SEQUENCES_SCHEMA = """sequence_id long, size_class int, n_tokens long, token_ids binary,
    pieces array<struct<doc_id: long, row_no: long, start: long, length: long, doc_tokens: long, offset: long>>"""
_TOKENS_PER_BATCH = 1024 * 1024


class Piece(NamedTuple):
    """A slice of `length` tokens at offset `start` of `document`, the document's full array of token ids."""

    doc_id: int | None
    row_no: int
    document: np.ndarray
    start: int
    length: int

    def split(self, offset: int) -> tuple["Piece", "Piece"]:
        return self._replace(length=offset), self._replace(
            start=self.start + offset, length=self.length - offset
        )


@dataclass(frozen=True)
class HarmonicPacking:
    """Harmonic bin packing into sequences of `capacity` tokens, using `classes` size classes.

    Except for each task's last sequence, padding is at most the fraction `max_padding` of the capacity or fewer than
    `classes` tokens, whichever bound is larger. A higher `max_padding` splits fewer documents.
    """

    capacity: int = 2048
    classes: int = 12
    max_padding: float = 0.01

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or not 0 <= self.max_padding < 1:
            raise ValueError(
                "capacity and classes must be positive, and max_padding a share below 1"
            )

    def bins(self, documents: Iterable[Piece]) -> Iterator[tuple[int, list[Piece]]]:
        """Yield the size class and pieces of each sequence. At most one bin per class is open at a time."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        next_fit_bin = _NextFitBin(self)
        for piece in chain.from_iterable(map(self._cut, documents)):
            size_class = self.capacity // piece.length
            if size_class >= self.classes:
                yield from next_fit_bin.add(piece)
                continue
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
        for piece in chain.from_iterable(open_bins.values()):
            yield from next_fit_bin.add(piece)
        yield from next_fit_bin.close()

    def is_full_enough(self, n_tokens: int) -> bool:
        return self.capacity - n_tokens <= self.max_padding * self.capacity

    def _cut(self, remainder: Piece) -> Iterator[Piece]:
        while (
            n_slots := self.capacity // remainder.length
        ) < self.classes and not self.is_full_enough(n_slots * remainder.length):
            piece, remainder = remainder.split(self.capacity // (n_slots + 1))
            yield piece
        yield remainder


class _NextFitBin:
    """Next-fit bin for the final size class. It also receives the pieces of incomplete bins at the end of the input."""

    def __init__(self, method: HarmonicPacking) -> None:
        self._method = method
        self._pieces: list[Piece] = []
        self._used = 0

    def add(self, piece: Piece) -> Iterator[tuple[int, list[Piece]]]:
        remaining_capacity = self._method.capacity - self._used
        if piece.length > remaining_capacity:
            if not self._method.is_full_enough(self._used):
                head, piece = piece.split(remaining_capacity)
                self._pieces.append(head)
            yield from self.close()
        self._pieces.append(piece)
        self._used += piece.length

    def close(self) -> Iterator[tuple[int, list[Piece]]]:
        if self._pieces:
            yield self._method.classes, self._pieces
        self._pieces, self._used = [], 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    method: HarmonicPacking = HarmonicPacking(),
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the token ids into sequences without a shuffle.

    Each sequence has a `size_class`, `n_tokens` before padding, and `token_ids` as little-endian 32-bit integers.
    `token_ids` is padded to capacity with `pad_id`, unless `n_tokens` is a power of two. `pieces` records the source
    document and token range stored at each `offset`.

    Every row is treated as a document, even with a null or duplicate id; `row_no` distinguishes such rows. Null or
    empty text yields only `end_id`. Partitions are sorted before packing, so task retries produce the same sequences.
    """
    prepare_python_tasks(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = StructType.fromDDL(_SEQUENCES_SCHEMA)
    eos_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        with borrowed_encoder(tokenizer_broadcast.value) as encoder:
            for batch in batches:
                encoded = encoder.encode(batch["text"])
                for ids, doc_id, row_no in zip(
                    encoded, batch["doc_id"].to_pylist(), batch["row_no"].to_pylist()
                ):
                    document = np.frombuffer(ids + eos_bytes, TOKEN_ID_DTYPE)
                    yield Piece(doc_id, row_no, document, 0, len(document))

    def build_sequence_row(
        sequence_id: int, size_class: int, pieces: list[Piece]
    ) -> tuple:
        ids = np.full(method.capacity, pad_id, TOKEN_ID_DTYPE)
        piece_metadata = []
        n_tokens = 0
        for doc_id, row_no, document, start, length in pieces:
            ids[n_tokens : n_tokens + length] = document[start : start + length]
            piece_metadata.append(
                (doc_id, row_no, start, length, len(document), n_tokens)
            )
            n_tokens += length
        return (
            sequence_id,
            size_class,
            n_tokens,
            (ids[:n_tokens] if n_tokens.bit_count() == 1 else ids).tobytes(),
            piece_metadata,
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = tokenize_batches(batches)
        if (first := next(documents, None)) is not None:
            # monotonically_increasing_id reserves 2 ** 33 ids per partition, so number sequences from the first row_no.
            numbered_bins = enumerate(
                method.bins(chain([first], documents)), first.row_no
            )
            rows = (
                build_sequence_row(sequence_id, *packed_bin)
                for sequence_id, packed_bin in numbered_bins
            )
            yield from to_record_batches(
                rows, to_arrow_schema(schema), 1 + _TOKENS_PER_BATCH // method.capacity
            )

    return (
        docs.select(F.col("doc_id").cast("long"), decodable_text().alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("row_no", F.monotonically_increasing_id())
        .mapInArrow(pack_partition, schema)
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per piece in `sequences`, with a checksum of the token ids actually stored at its offset."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    return sequences.selectExpr(
        "sequence_id", "size_class", "token_ids", "inline(pieces)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32(substring(token_ids, int({bytes_per_token} * offset + 1), int({bytes_per_token} * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "row_no",
    )
