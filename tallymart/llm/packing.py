"""Packs documents into training sequences of several lengths (hierarchical balance packing).

Each document is assigned to the smallest context-size tier that fits it. Tiers are packed from
longest to shortest, and unused space in long windows is filled from the shorter tiers. Sequences
of the same tier are then batched into steps in which every device has the same token count and
nearly the same attention cost.

Packing runs within each input partition, in pools of a few million tokens, so tokens are never
shuffled. Only step planning runs across the whole corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.llm import arrays
from tallymart.llm.frames import iter_text_blocks, use_small_batches
from tallymart.llm.tokens import Encoder, read_tokenizer
from tallymart.operators.ranking import with_running_totals
from tallymart.sources.scratch import staged

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "tier int, token_ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)


class Piece(NamedTuple):
    """A contiguous range of tokens from one document. Pieces sort by length."""

    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        remainder = Piece(self.length - length, self.document, self.start + length)
        return Piece(length, self.document, self.start), remainder


def _fill_window(window: list[Piece], free_space: int, pending: list[Piece]) -> None:
    """Greedily fill ``window`` with the longest pieces that fit; if none fit, split the shortest."""
    while free_space and pending:
        num_fitting = bisect_right(pending, free_space, key=lambda piece: piece.length)
        piece = pending.pop(max(num_fitting - 1, 0))
        if piece.length > free_space:
            piece, remainder = piece.cut(free_space)
            insort(pending, remainder)
        window.append(piece)
        free_space -= piece.length


def plan_windows(
    lengths: Iterable[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield each window's tier and pieces, given document ``lengths`` and ascending ``tiers``.

    Every window except the last is filled exactly, using at most one split per window.
    """
    max_tier, pending = tiers[-1], []
    for doc_index, length in enumerate(lengths):
        aligned_length = length - length % max_tier
        for start in range(0, aligned_length, max_tier):
            yield max_tier, [Piece(max_tier, doc_index, start)]
        if aligned_length < length:
            pending.append(Piece(length - aligned_length, doc_index, aligned_length))

    pending.sort()
    while pending:
        window = [pending.pop()]
        tier = tiers[bisect_left(tiers, window[0].length)]
        _fill_window(window, tier - window[0].length, pending)
        yield tier, window


def _pack_pool(
    pool: list[tuple[pa.Array, np.ndarray, np.ndarray]],
    tiers: Sequence[int],
    schema: pa.Schema,
) -> pa.RecordBatch:
    """Pack blocks of ``(doc_ids, doc_lengths, tokens)`` into a record batch of sequences."""
    doc_ids, doc_lengths, tokens = zip(*pool)
    doc_lengths, tokens = np.concatenate(doc_lengths), np.concatenate(tokens).astype(
        "<u4", copy=False
    )
    window_tiers, windows = zip(*plan_windows(doc_lengths.tolist(), tiers))

    piece_counts = np.array([len(window) for window in windows])
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window]
    ).T
    src_offsets = arrays.sizes_to_offsets(doc_lengths)[doc_indices] + starts
    dst_offsets = arrays.sizes_to_offsets(lengths)
    packed_tokens = np.concatenate(
        [tokens[a:b] for a, b in zip(src_offsets, src_offsets + lengths)]
    )
    window_bounds = dst_offsets[arrays.sizes_to_offsets(piece_counts)]
    buffers = [None, pa.py_buffer(4 * window_bounds), pa.py_buffer(packed_tokens)]
    piece_offsets = dst_offsets[:-1] - np.repeat(window_bounds[:-1], piece_counts)
    fields = [
        pa.concat_arrays(doc_ids).take(doc_indices),
        starts,
        lengths,
        doc_lengths[doc_indices],
        piece_offsets,
    ]
    columns = [
        pa.array(window_tiers),
        pa.Array.from_buffers(pa.large_binary(), len(windows), buffers),
        arrays.list_array(
            piece_counts, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
        ),
    ]
    return pa.record_batch(columns, schema.names).cast(schema)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenize each document's ``text``, append ``eos_token_id``, and pack into sequences.

    Returns a materialised DataFrame with one row per sequence: a unique ``sequence_id``, its
    ``tier`` (the context size), its ``token_ids`` as little-endian uint32 values, and its ``pieces``
    (``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``offset`` in the sequence).

    Every token belongs to exactly one piece. Only the last sequence of a pool can be shorter than
    its tier. A null or empty text yields just the EOS token, and long texts are split across pieces
    rather than truncated. Each row is a document, even if its id is null or duplicated; other
    columns are ignored. Among pieces of equal length, the later document is placed first.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("Give at least one tier, and only positive sizes")
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        read_tokenizer(spark, tokenizer_path)
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool, token_count = None, [], 0
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value, eos_token_id)
            doc_ids = batch["doc_id"]
            for texts in iter_text_blocks([batch["text"]]):
                lengths, tokens = encoder.encode(texts)
                pool.append((doc_ids[: len(texts)], lengths, tokens))
                doc_ids = doc_ids[len(texts) :]
                token_count = token_count + len(tokens)
                if token_count >= pool_tokens:
                    yield _pack_pool(pool, tiers, schema)
                    pool, token_count = [], 0
        if pool:
            yield _pack_pool(pool, tiers, schema)

    use_small_batches(spark)
    inputs = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    sequences = inputs.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    # A retried task may pack differently, so materialise the result before any downstream use.
    return staged(
        sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")
    )


def plan_steps(
    sequences: DataFrame, devices: int = 8, device_tokens: int = 8192
) -> DataFrame:
    """Return the ``tier``, ``attention_cost``, ``step`` and ``device`` of each ``sequence_id``.

    A step holds sequences of one tier: ``device_tokens`` tokens per device, or one sequence if that
    is longer. Steps are numbered from 0 within each tier, and only a tier's last step can be
    incomplete. The cost of a sequence is the sum of its squared piece lengths. Sequences of similar
    cost share a step and are assigned to devices in snake order to avoid stragglers. Steps are
    ordered by cost; shuffle them for training.
    """
    cost = aggregate("pieces.length", lit(0).cast("bigint"), lambda acc, n: acc + n * n)
    costs = sequences.select("sequence_id", "tier", cost.alias("attention_cost"))
    ranked = with_running_totals(
        costs, ["tier"], [desc("attention_cost"), col("sequence_id")]
    )
    sequences_per_step = devices * greatest(floor(device_tokens / col("tier")), lit(1))
    row_index = col("position") - 1
    snake_index = row_index % sequences_per_step % (2 * devices)
    return ranked.select(
        *costs.columns,
        floor(row_index / sequences_per_step).alias("step"),
        least(snake_index, 2 * devices - 1 - snake_index).cast("int").alias("device"),
    )
