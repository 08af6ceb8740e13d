"""Extract the main text of web pages using per-host voting on the DOM path of the content.

Scoring a page in isolation is unreliable: its comments may be longer than its article. Pages on the same host share a
few templates, so extraction runs in two passes. First, each page votes for the path of tags and classes to its best
container. Each page is then parsed again and its text extracted using the top-ranked paths for its host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallario.llm.batches import rebatch_by_bytes
from tallario.llm.corpus import join_groups, stage, text_or_empty
from tallario.llm.html_blocks import Page
from tallario.operators.ranking import top_n_per_group

PATHS_PER_HOST = 4
MIN_PAGE_FRACTION = 0.2
MAX_PATH_CHARACTERS = 500
HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, paths_per_host: int = PATHS_PER_HOST
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one line per block) for each row of ``pages``.

    Removes menus, headers, footers, sidebars, notices, adverts, forms, comments and hidden elements, decodes character
    references and collapses whitespace. Null or empty ``html`` yields empty text. A page that has no host or matches
    none of its host's paths falls back to its own best container. Duplicate rows each produce a result and a vote.
    Other columns are ignored.
    """
    ranked = F.sort_array(F.collect_list(F.struct("rank", "path")))
    host_paths = find_top_content_paths(pages, paths_per_host).groupBy(
        F.xxhash64("host").alias("host_key")
    )
    host_paths = stage(
        host_paths.agg(ranked["path"].alias("paths"), F.max("pages").alias("size")),
        "host-paths",
    )

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html"):
            rows = zip(
                batch["html"].to_pylist(), batch["paths"].to_pylist(), strict=True
            )
            texts = pa.array(
                [Page(markup).main_text(paths or ()) for markup, paths in rows],
                pa.string(),
            )
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    # Give each page without a host its own join key to avoid skewing a single task.
    host_key = F.when(_extract_host() != "", F.xxhash64(_extract_host())).otherwise(
        F.xxhash64("page_id", "url")
    )
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    ).withColumn("host_key", host_key)
    rows = join_groups(rows, host_paths, "host_key", ["page_id", "url"]).select(
        "page_id", "url", "html", "paths"
    )
    return rows.mapInArrow(extract_texts, "page_id long, url string, text string")


def find_top_content_paths(
    pages: DataFrame, paths_per_host: int = PATHS_PER_HOST
) -> DataFrame:
    """Return each host's top content paths that have votes from at least ``MIN_PAGE_FRACTION`` of its pages.

    Output columns are ``host``, ``path`` (hash), ``spelled`` (path string), ``votes``, ``rank`` and ``pages`` (the
    host's page count). Pages with no non-link content do not vote. Ties are broken by path string, in ascending order.
    """

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html"):
            best = [
                Page(markup).best_container() for markup in batch["html"].to_pylist()
            ]
            path_hashes = pa.array(
                [container.path if container.score else None for container in best],
                pa.int64(),
            )
            path_strings = pa.array(
                [container.spelled_path()[-MAX_PATH_CHARACTERS:] for container in best],
                pa.string(),
            )
            yield pa.record_batch(
                {"host": batch["host"], "path": path_hashes, "spelled": path_strings}
            )

    host_pages = pages.select(
        _extract_host().alias("host"), text_or_empty("html").alias("html")
    ).filter("host != ''")
    page_votes = host_pages.mapInArrow(
        emit_votes, "host string, path long, spelled string"
    )
    vote_counts = stage(
        page_votes.groupBy("host", "path", "spelled").agg(F.count("*").alias("votes")),
        "path-votes",
    )
    page_counts = vote_counts.groupBy("host").agg(F.sum("votes").alias("pages"))
    top_paths = top_n_per_group(
        vote_counts.dropna(),
        ["host"],
        [F.desc("votes"), "spelled", "path"],
        paths_per_host,
    )
    return top_paths.join(page_counts, "host").filter(
        F.col("votes") >= MIN_PAGE_FRACTION * F.col("pages")
    )


def _extract_host() -> Column:
    """Return the lowercased host of ``url``, or an empty string if there is none."""
    return F.lower(F.regexp_extract(text_or_empty("url"), HOST_PATTERN, 1))
