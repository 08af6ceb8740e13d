"""Pack encoded documents into fixed-length training sequences, with little padding and few splits.

Each document fills as many full sequences as it can. Its remainder becomes one piece in a cutting-stock problem, which
is solved on the histogram of remainder lengths. Pieces are then ranked within each length, and the rank determines the
pattern and slot that a piece is assigned to.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallario.llm.corpus import ROWS_PER_SALT, stage
from tallario.llm.cutting_stock import Pattern, solve_cutting_stock
from tallario.operators.joins import broadcast_if_small
from tallario.operators.ranking import with_running_totals
from tallario.workspace import MAX_TASKS, literal_table

SEQUENCE_LENGTH = 1024
MAX_PADDING = 0.005
ID_BYTES = 4
PIECES_PER_RUN = 64

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids",
    "doc_tokens",
    "sequence_id",
    "offset",
)
SLOT_SCHEMA = (
    "length long, first_rank long, ranks long, origin long, stride long, copies long"
)


def pack_documents(
    encoded_df: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Append ``separator_id`` to each document's packed ``ids``, split them into pieces and assign those to sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` in the document, ``ids``, ``doc_tokens``,
    ``sequence_id`` and its ``offset`` in that sequence. Sequences are numbered from 0, and their pieces are contiguous.

    If even the best patterns would exceed the ``max_padding`` ratio, those with the most padding are discarded: their
    pieces are concatenated and split at sequence boundaries. Every row is packed, including duplicates and rows with a
    null id. Null or empty ``ids`` yield only the separator, and empty input yields no rows. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(separator_id.to_bytes(ID_BYTES, "little"))
    )
    pieces_df = stage(
        _split_documents(encoded_df.select("doc_id", ids.alias("ids")), capacity),
        "token-pieces",
    )
    histogram = dict(pieces_df.filter("length > 0").groupBy("length").count().collect())
    num_full_sequences = histogram.pop(capacity, 0)

    full_df = pieces_df.filter(F.col("length") == capacity).withColumnRenamed(
        "whole_ids", "ids"
    )
    remainders_df = pieces_df.filter(
        F.col("length").between(1, capacity - 1)
    ).withColumnRenamed("rest_ids", "ids")
    slots = _build_slots(
        solve_cutting_stock(histogram, capacity),
        num_full_sequences,
        capacity,
        max_padding,
    )
    assigned_df = _assign_positions(
        _rank_within_length(remainders_df, histogram, capacity),
        literal_table(pieces_df.sparkSession, slots, SLOT_SCHEMA),
        capacity,
    )
    return (
        _assign_full_sequence_ids(full_df)
        .select(*PIECE_COLUMNS)
        .union(assigned_df.select(*PIECE_COLUMNS))
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return each sequence's ``ids`` padded to ``capacity``, its unpadded ``tokens`` count and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_BYTES,
        F.lit(padding_id.to_bytes(ID_BYTES, "little")),
    )
    return grouped_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _slice_token_ids(start: Column, length: Column) -> Column:
    return F.substr(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )


def _split_documents(docs_df: DataFrame, capacity: int) -> DataFrame:
    """Split each document into full-length pieces followed by one remainder, which may be empty.

    The two kinds store their ids in separate columns, so later reads can prune the other. ``number`` indexes a task's
    pieces and ``doc_number`` its documents. Long documents are first split into runs of pieces to reduce copying.
    """
    run_length = PIECES_PER_RUN * capacity
    docs_df = docs_df.withColumns(
        {
            "doc_tokens": F.expr(f"length(ids) div {ID_BYTES}"),
            "doc_number": F.monotonically_increasing_id(),
        }
    )
    runs_df = docs_df.withColumn(
        "run", F.explode(F.sequence(F.lit(0), "doc_tokens", F.lit(run_length)))
    )
    runs_df = runs_df.withColumn(
        "ids", _slice_token_ids(F.col("run"), F.lit(run_length))
    )
    starts = F.sequence(
        "run", F.least("doc_tokens", F.col("run") + (run_length - 1)), F.lit(capacity)
    )
    pieces_df = runs_df.withColumn("start", F.explode(starts))
    length = F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
    ids = _slice_token_ids(F.col("start") - F.col("run"), length)
    return pieces_df.select(
        "doc_id",
        "doc_tokens",
        "doc_number",
        F.monotonically_increasing_id().alias("number"),
        F.spark_partition_id().alias("task"),
        "start",
        length.alias("length"),
        F.when(length == capacity, ids).alias("whole_ids"),
        F.when(length < capacity, ids).alias("rest_ids"),
    )


def _assign_full_sequence_ids(full_df: DataFrame) -> DataFrame:
    """Assign the lowest sequence ids to full-length pieces without shuffling them.

    Relies on each earlier document in a task having exactly one remainder.
    """
    full_df = full_df.withColumn("nth", F.col("number") - F.col("doc_number"))
    task_stats_df = full_df.groupBy("length", "task").agg(
        F.count("*").alias("pieces"), F.min("nth").alias("first")
    )
    task_stats_df = with_running_totals(task_stats_df, ["length"], ["task"], ["pieces"])
    task_offsets_df = broadcast_if_small(
        task_stats_df.select("task", F.expr("running_pieces - pieces - first AS shift"))
    )
    position_columns = {
        "sequence_id": F.col("nth") + F.col("shift"),
        "offset": F.lit(0).cast("long"),
    }
    return full_df.join(task_offsets_df, "task").withColumns(position_columns)


def _build_slots(
    patterns: Mapping[Pattern, int],
    num_full_sequences: int,
    capacity: int,
    max_padding: float,
) -> list[tuple]:
    """Map rank ranges for each piece length to token positions in the concatenation of all sequences.

    Starting at ``origin``, a range places ``copies`` adjacent pieces every ``stride`` tokens. The number of ranges is
    bounded: there are at most two patterns per length, each with fewer than ``sqrt(2 * capacity)`` distinct lengths.
    """
    total_tokens = num_full_sequences * capacity + sum(
        sum(pattern) * repeats for pattern, repeats in patterns.items()
    )
    slots = []
    next_rank = Counter()
    fallback_counts = Counter()
    origin, padding = num_full_sequences * capacity, 0

    def add_slot(
        length: int, num_ranks: int, start: int, stride: int, copies: int
    ) -> None:
        slots.append((length, next_rank[length], num_ranks, start, stride, copies))
        next_rank[length] += num_ranks

    for pattern, repeats in sorted(
        patterns.items(), key=lambda item: (-sum(item[0]), item[0])
    ):
        padding += (capacity - sum(pattern)) * repeats
        if padding > max_padding * (total_tokens + padding):
            fallback_counts.update(
                {
                    length: copies * repeats
                    for length, copies in Counter(pattern).items()
                }
            )
            continue
        offset = 0
        for length, copies in Counter(pattern).items():
            add_slot(length, copies * repeats, origin + offset, capacity, copies)
            offset += copies * length
        origin += repeats * capacity
    for length, count in sorted(fallback_counts.items(), reverse=True):
        add_slot(length, count, origin, length, 1)
        origin += count * length
    return slots


def _rank_within_length(
    remainders_df: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add each piece's zero-based ``rank`` within its ``length``.

    Frequent lengths are salted into buckets to avoid skew. There are at most ``MAX_TASKS + capacity`` buckets, whose
    starting ranks are broadcast.
    """
    rows_per_bucket = max(ROWS_PER_SALT, math.ceil(sum(histogram.values()) / MAX_TASKS))
    salt_counts = ", ".join(
        str(histogram.get(length, 0) // rows_per_bucket + 1)
        for length in range(capacity)
    )
    remainders_df = remainders_df.withColumn(
        "salt", F.expr(f"pmod(xxhash64(doc_id), array({salt_counts})[int(length)])")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    bucket_offsets_df = (
        remainders_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy("doc_id", "number")
        )
        - 1
    )
    return remainders_df.join(
        F.broadcast(bucket_offsets_df), ["length", "salt"]
    ).withColumn("rank", F.col("before") + rank_in_bucket)


def _assign_positions(
    ranked_df: DataFrame, slots_df: DataFrame, capacity: int
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``. A piece that crosses a sequence boundary is split in two."""
    rank_in_slot = F.col("rank") - F.col("first_rank")
    assigned_df = (
        ranked_df.join(F.broadcast(slots_df), "length")
        .withColumn("nth", rank_in_slot)
        .filter("nth >= 0 AND nth < ranks")
    )
    assigned_df = assigned_df.withColumn(
        "position", F.expr("origin + nth div copies * stride + nth % copies * length")
    )
    head_length = F.least("length", capacity - F.col("position") % capacity)
    segments = [
        (F.lit(0).cast("long"), head_length),
        (head_length, F.col("length") - head_length),
    ]
    segments = F.array(
        *(
            F.struct(offset.alias("skipped"), length.alias("taken"))
            for offset, length in segments
        )
    )
    segments_df = assigned_df.select("*", F.inline(segments)).filter("taken > 0")
    return segments_df.withColumns(
        {
            "start": F.col("start") + F.col("skipped"),
            "length": F.col("taken"),
            "ids": _slice_token_ids(F.col("skipped"), F.col("taken")),
            "sequence_id": F.expr(f"(position + skipped) div {capacity}"),
            "offset": F.expr(f"(position + skipped) % {capacity}"),
        }
    )
