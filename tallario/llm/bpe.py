"""Byte-level BPE tokenization. Frequent words are looked up in a memory-mapped transducer; others use exact merges."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallario.llm.batches import rebatch_by_bytes
from tallario.llm.corpus import stage, text_or_empty
from tallario.llm.transducer import Transducer, compile_lexicon
from tallario.llm.vocabulary import TOKEN_ID_DTYPE, LONG_WORD_BYTES, Vocabulary
from tallario.sources import files
from tallario.workspace import new_scratch_path

MAX_LEXICON_WORDS = 100_000
BINS_PER_DOUBLING = 16
COUNTS_PER_BATCH = 1 << 20


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``word`` that is short enough for the lexicon."""

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"}).to_batches(1 << 16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in rebatch_by_bytes(batches, "text"):
            words, counts = (
                vocabulary.splitter.split(batch["text"])[0].value_counts().flatten()
            )
            is_short = pc.less_equal(pc.binary_length(words), LONG_WORD_BYTES)
            partial_counts.append(
                pa.table({"word": words.cast(pa.binary()), "count": counts}).filter(
                    is_short
                )
            )
            if sum(map(len, partial_counts)) >= COUNTS_PER_BATCH:
                yield from merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from merge_counts(partial_counts)

    counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "word binary, count long"
    )
    return counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def get_most_frequent_words(counts_df: DataFrame, max_words: int) -> list[bytes]:
    """Return up to ``max_words`` most frequent words. A histogram sets the cutoff, so no other words are collected."""
    frequency_bin = F.floor(BINS_PER_DOUBLING * F.log2("count")).alias("frequency")
    repeated_df = stage(
        counts_df.filter("count > 1").select("word", frequency_bin), "word-frequencies"
    )
    histogram = sorted(repeated_df.groupBy("frequency").count().collect(), reverse=True)
    running_totals = accumulate(num_words for _, num_words in histogram)
    cutoff = next(
        (
            bin_index
            for (bin_index, _), total in zip(histogram, running_totals)
            if total > max_words
        ),
        0,
    )
    return repeated_df.filter(F.col("frequency") > cutoff).toArrow()["word"].to_pylist()


@dataclass(frozen=True)
class BpeCodec:
    """BPE encoder and decoder that matches the tokenizers library, without adding or skipping special tokens.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``. Each input
    row produces one output row, including duplicate rows and rows with null ids. Null text or ``ids`` is treated as
    empty, and only the documented columns are returned. The lexicon is just an optimization: without one, every word
    goes through the BPE merges.
    """

    vocabulary: Vocabulary
    lexicon_file: str | None = None

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        lexicon_words: int = MAX_LEXICON_WORDS,
    ) -> BpeCodec:
        """Build a codec with a lexicon of up to ``lexicon_words`` frequent words, distributed to every executor."""
        spark = docs.sparkSession
        words = get_most_frequent_words(count_words(docs, vocabulary), lexicon_words)
        packed_ids = vocabulary.merge(pa.array(words, pa.binary())).to_pylist()
        lexicon = compile_lexicon(
            zip(
                words,
                (np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in packed_ids),
                strict=True,
            )
        )
        path = new_scratch_path(spark, "lexicon") + ".fst"
        files.write_bytes(spark, path, lexicon)
        spark.sparkContext.addFile(files.qualify_path(spark, path))
        return cls(vocabulary, path.rpartition("/")[2])

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text``, returning ``doc_id`` and ``ids``."""
        return _texts(docs).mapInArrow(self._encode, "doc_id long, ids binary")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids``, returning ``doc_id`` and ``text``. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
        return ids_df.mapInArrow(
            self._decode, "doc_id long, ids binary, text string"
        ).drop("ids")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in the same task to audit an encoding, returning ``doc_id``, ``ids`` and ``text``."""
        schema = "doc_id long, ids binary, text string"
        return _texts(docs).mapInArrow(
            lambda batches: self._decode(self._encode(batches)), schema
        )

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup_fn = (
            Transducer(SparkFiles.get(self.lexicon_file)).look_up
            if self.lexicon_file
            else None
        )
        for batch in rebatch_by_bytes(batches, "text"):
            ids = self.vocabulary.encode(batch["text"], lookup_fn)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.cast(pa.binary())}
            )

    def _decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "ids"):
            yield batch.append_column(
                "text", self.vocabulary.decode(batch["ids"]).cast(pa.string())
            )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
