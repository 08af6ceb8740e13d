"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

Lines are first deduplicated by word set, keeping the earliest. Each remaining line is indexed under its rarest words
(prefix filtering), and the lines in each posting list are filtered to produce candidate pairs. These pairs are then
verified against their actual words.

One earlier match is enough to remove a line, so each line is first compared with a few candidates from its own block
of each posting list. Only if none matches does the search expand to all blocks, with a growing candidate limit, until
the candidates are exhausted. A million variants of one notice therefore cost about a million comparisons, with no
false negatives.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallario.llm import line_index, line_packets
from tallario.llm.corpus import (
    ASCII_WHITESPACE,
    join_groups,
    broadcast_if_few,
    get_texts_by_id,
    join_salted,
    stage,
)
from tallario.llm.counters import aggregate_counters
from tallario.operators.joins import BROADCAST_ROWS, union_all
from tallario.operators.ranking import first_per_key

SIMILARITY_THRESHOLD = 0.8
BLOCK_ROWS = 1_024
SAMPLES_PER_BLOCK = 16
INITIAL_CANDIDATES = 2
CANDIDATE_GROWTH_FACTOR = 16
# Maximum number of skewed words (eight bytes each) to send to every task.
MOST_SENT_WORDS = 2_000_000

LINE_KEY = ["doc_id", "line"]
OTHER_LINE_KEY = ["other_doc_id", "other_line"]
POSTING_COLUMNS = [*LINE_KEY, "size", "position", "bitmap_0", "bitmap_1"]
LINE_TYPE = "struct<doc_id: long, line: int>"


def remove_near_duplicate_lines(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and zero-based ``removed_lines`` per document.

    Lines are split on line feeds and ordered by document id and line number. A line is removed if its ASCII-lowercased
    word set has at least the given Jaccard ``similarity`` to that of any earlier line, even one that is itself removed.
    Blank lines are always kept, and null text is treated as empty. Rows are deduplicated by id, keeping the text that
    sorts last; rows with a null id and all other columns are ignored. ``block_rows`` does not affect the result.
    """
    if not 0.001 <= similarity <= 1:
        raise ValueError("similarity must lie between 0.001 and 1")
    texts = get_texts_by_id(docs)
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    frequencies = line_index.quantise_frequencies(
        aggregate_counters(texts, line_index.count_words, 1 << line_index.COUNTER_BITS)
    )
    sketches = texts.mapInArrow(
        partial(line_index.sketch_lines, frequencies=frequencies, similarity=threshold),
        line_index.SKETCH_SCHEMA,
    )
    digest_columns = ["digest_0", "digest_1"]
    word_sets = stage(
        first_per_key(sketches, digest_columns, LINE_KEY).drop(*digest_columns),
        "line-sets",
    )
    retained_lines = word_sets.select(*LINE_KEY).join(
        _find_near_duplicate_lines(texts, word_sets, threshold, block_rows),
        LINE_KEY,
        "left_anti",
    )
    return _rebuild_texts(texts, _group_lines_by_document(retained_lines, "staying"))


def _group_lines_by_document(lines: DataFrame, output_column: str) -> DataFrame:
    """Collect already distinct line numbers into a list per document.

    Repartitions first because a document's lines are too scattered for map-side aggregation to help.
    """
    return (
        lines.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("line").alias(output_column))
    )


def _find_near_duplicate_lines(
    texts: DataFrame, word_sets: DataFrame, similarity: Fraction, block_rows: int
) -> DataFrame:
    """Return the lines in ``word_sets`` that are near-duplicates of an earlier line."""
    skewed_words = _find_skewed_words(word_sets, block_rows)
    postings = _build_postings(word_sets, skewed_words)
    search_results = _search_within_blocks(word_sets, skewed_words, similarity)
    limit = INITIAL_CANDIDATES
    matches = []
    partially_searched = [postings.filter("blocks > 1").select(*LINE_KEY, "position")]
    while True:
        candidates = stage(search_results, "line-candidates")
        matches.append(
            stage(_verify_candidates(texts, candidates, similarity), "line-matches")
        )

        unfinished = union_all(
            [
                *partially_searched,
                candidates.filter("unfinished").select(*LINE_KEY, "position"),
            ]
        )
        pending = stage(
            unfinished.join(broadcast_if_few(matches[-1]), LINE_KEY, "left_anti"),
            "pending-lines",
        )
        if pending.isEmpty():
            return broadcast_if_few(union_all(matches))
        pending = broadcast_if_few(pending)
        probes = _build_postings(
            word_sets.join(pending, LINE_KEY, "left_semi"), skewed_words
        ).join(pending, pending.columns, "left_semi")
        limit = limit * CANDIDATE_GROWTH_FACTOR
        partially_searched = []
        search_results = _search_candidates(
            _replicate_probes_across_blocks(
                postings, stage(probes, "asking-postings"), similarity
            ),
            similarity,
            limit,
        )


def _search_candidates(rows: DataFrame, similarity: Fraction, wanted: int) -> DataFrame:
    search = partial(line_index.find_candidates, similarity=similarity, wanted=wanted)
    return rows.mapInArrow(search, line_index.CANDIDATE_SCHEMA)


def _search_within_blocks(
    word_sets: DataFrame, crowded: DataFrame, similarity: Fraction
) -> DataFrame:
    """Find the initial candidates for each posting within its own block.

    Postings are packed into packets for the shuffle, unless there are so many skewed words (``crowded``) that they
    require a shuffle join.
    """
    if crowded.count() > MOST_SENT_WORDS:
        rows = _cluster_by_block(_build_postings(word_sets, crowded), ["word", "block"])
        return _search_candidates(
            rows.withColumn("asks", F.lit(True)), similarity, INITIAL_CANDIDATES
        )

    words, block_counts = (
        column.to_numpy()
        for column in crowded.select("word", "blocks").toArrow().sort_by("word")
    )
    estimated_postings = (
        word_sets.agg(F.sum(F.col("size") * float(1 - similarity) + 1)).first()[0] or 1
    )
    num_buckets = math.ceil(estimated_postings / line_packets.BUCKET_POSTINGS)
    pack = partial(
        line_packets.pack_postings,
        crowded=words,
        blocks=block_counts,
        buckets=num_buckets,
    )
    packets = (
        word_sets.mapInArrow(pack, line_packets.PACKET_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return packets.mapInArrow(
        lambda batches: line_index.find_candidates(
            line_packets.unpack_postings(batches), similarity, INITIAL_CANDIDATES
        ),
        line_index.CANDIDATE_SCHEMA,
    )


def _cluster_by_block(
    postings: DataFrame, block_columns: list[str], *extra_columns: str
) -> DataFrame:
    """Repartition and sort postings so each block is contiguous. A single long key lets Spark use radix sort."""
    keyed = postings.select(
        F.xxhash64(*block_columns).alias("key"), *POSTING_COLUMNS, *extra_columns
    )
    return keyed.repartition("key").sortWithinPartitions("key")


def _replicate_probes_across_blocks(
    postings: DataFrame, probes: DataFrame, similarity: Fraction
) -> DataFrame:
    """Co-locate each block's ``probes`` with every block of their posting list that could contain a match.

    The length and positional filters are first applied to whole groups of postings. Lines generated from one template
    share a long posting list, but the shared word is too late in their prefixes to match, so they are never replicated.
    """
    blocks = probes.select("word", "blocks").distinct()
    blocks = stage(
        blocks.select(
            "word", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        ),
        "lists",
    )
    indexed = stage(
        postings.join(broadcast_if_few(blocks), ["word", "block"], "left_semi"),
        "listed-postings",
    )
    indexed = indexed.withColumnRenamed("block", "other_block")

    join_keys = ["word", "size", "position"]
    block_stats = indexed.groupBy(
        "word", "other_block", F.col("size").alias("other_size")
    )
    block_stats = block_stats.agg(
        F.max(F.col("size") - F.col("position")).alias("other_room")
    )
    max_overlap = F.least(F.col("size") - F.col("position"), "other_room")
    routes = probes.select(*join_keys).distinct().join(block_stats, "word")
    routes = routes.filter(
        _meets_similarity_threshold(
            max_overlap, F.col("size"), F.col("other_size"), similarity
        )
    )
    routed_probes = stage(
        probes.join(routes.select(*join_keys, "other_block").distinct(), join_keys),
        "routed-postings",
    )
    targets = indexed.join(
        routed_probes.select("word", "block", "other_block").distinct(),
        ["word", "other_block"],
    )

    rows = routed_probes.withColumn("asks", F.lit(True)).unionByName(
        targets.withColumn("asks", F.lit(False))
    )
    return _cluster_by_block(rows, ["word", "block", "other_block"], "asks")


def _meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, similarity: Fraction
) -> Column:
    """Return whether two sets of the given sizes with ``overlap`` words in common meet the Jaccard threshold."""
    overlap_factor = similarity.numerator + similarity.denominator
    return (
        overlap.cast("long") * overlap_factor
        >= (size.cast("long") + other_size) * similarity.numerator
    )


def _find_skewed_words(word_sets: DataFrame, block_rows: int) -> DataFrame:
    """Return the words whose posting lists must be split into multiple ``blocks``.

    ``size`` is estimated from a sample and only affects partitioning.
    """
    interval = max(1, block_rows // SAMPLES_PER_BLOCK)
    sample = word_sets.filter(F.pmod(F.hash(*LINE_KEY), F.lit(interval)) == 0).select(
        F.explode("prefix").alias("word")
    )
    list_sizes = (
        sample.groupBy("word")
        .agg((F.count("*") * interval).alias("size"))
        .filter(F.col("size") > block_rows)
    )
    return stage(
        list_sizes.withColumn("blocks", F.ceil(F.col("size") / block_rows).cast("int")),
        "crowded-words",
    )


def _build_postings(word_sets: DataFrame, crowded: DataFrame) -> DataFrame:
    """Build one posting per line and prefix ``word``, assigned to one ``block`` of that word's posting list."""
    postings = word_sets.select(
        "*", F.posexplode("prefix").alias("position", "word")
    ).drop("prefix")
    postings = join_groups(
        postings.withColumnRenamed("size", "words"), crowded, "word", LINE_KEY
    )
    postings = (
        postings.drop("size").withColumnRenamed("words", "size").fillna(1, "blocks")
    )
    return postings.withColumn(
        "block", F.pmod(F.xxhash64(*LINE_KEY), "blocks").cast("int")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the lines whose exact similarity to at least one candidate meets the threshold.

    Candidates that appear in many pairs are salted to avoid join skew.
    """
    pairs = stage(
        candidates.select(*LINE_KEY, *OTHER_LINE_KEY).distinct(), "candidate-pairs"
    )
    if pairs.isEmpty():
        return pairs.select(*LINE_KEY)
    line_keys = pairs.select(
        F.inline(
            F.array(F.struct(*LINE_KEY), F.struct(*OTHER_LINE_KEY).cast(LINE_TYPE))
        )
    ).distinct()
    lines_by_doc = stage(
        _group_lines_by_document(line_keys, "wanted"), "candidate-lines"
    )
    if lines_by_doc.agg(F.sum(F.size("wanted"))).first()[0] <= BROADCAST_ROWS:
        lines_by_doc = F.broadcast(lines_by_doc)
    source_docs = texts.join(lines_by_doc, "doc_id").select(
        "doc_id", "wanted", _lines().alias("lines")
    )
    selected = F.transform(
        "wanted",
        lambda n: F.struct(
            n.alias("line"), F.get("lines", n).cast("binary").alias("text")
        ),
    )
    lines = stage(source_docs.select("doc_id", F.inline(selected)), "candidate-texts")

    key_counts = pairs.groupBy(*OTHER_LINE_KEY).agg(F.count("*").alias("size"))
    text_pairs = join_salted(
        pairs, lines.toDF(*OTHER_LINE_KEY, "other_text"), key_counts, LINE_KEY
    ).join(lines, LINE_KEY)
    return text_pairs.mapInArrow(
        partial(line_index.verify_pairs, similarity=similarity), LINE_TYPE
    ).distinct()


def _lines() -> Column:
    return F.split("text", "\n")


def _rebuild_texts(texts: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its retained and blank lines. A shuffle hash join avoids sorting all the texts."""
    docs = texts.join(retained_lines.hint("shuffle_hash"), "doc_id", "left").withColumn(
        "lines", _lines()
    )
    line_numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    blank_lines = F.filter(
        line_numbers,
        lambda n: F.ltrim(F.get("lines", n), F.lit(ASCII_WHITESPACE)) == "",
    )
    docs = docs.withColumn(
        "staying", F.sort_array(F.concat(F.coalesce("staying", F.array()), blank_lines))
    )
    return docs.select(
        "doc_id",
        F.array_join(F.transform("staying", lambda n: F.get("lines", n)), "\n").alias(
            "text"
        ),
        F.size("lines").cast("long").alias("n_lines"),
        F.array_except(line_numbers, "staying").alias("removed_lines"),
    )
