"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallario.llm.corpus import broadcast_if_few, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``root`` of its connected component.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This shrinks any graph,
    even a long chain, by a constant factor. Each iteration is staged, so a lost executor costs at most one iteration.
    """
    mappings = []
    edges = stage(_deduplicate_edges(edges), "links")
    for seed in count():
        if edges.isEmpty():
            break
        bidirectional = F.array(
            *(
                F.struct(F.col(x).alias("node"), F.col(y).alias("near"))
                for x, y in ("ab", "ba")
            )
        )
        candidates = [
            F.struct(F.xxhash64(F.lit(seed), x).alias("draw"), F.col(x).alias("to"))
            for x in ("node", "near")
        ]
        mapping_df = (
            edges.select(F.inline(bidirectional))
            .groupBy("node")
            .agg(F.min(F.least(*candidates))["to"].alias("root"))
        )
        mapping_df = stage(mapping_df, "moves")
        mappings.append(mapping_df)
        lookup_df = broadcast_if_few(mapping_df)
        contracted_df = edges.join(lookup_df.toDF("a", "new_a"), "a").join(
            lookup_df.toDF("b", "new_b"), "b"
        )
        edges = stage(
            _deduplicate_edges(contracted_df.select("new_a", "new_b").toDF("a", "b")),
            "links",
        )
    return _compose_mappings(mappings) if mappings else edges.toDF("node", "root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _compose_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each original node to its final root. Composing in reverse joins the large early tables only once."""
    roots_df = mappings[-1]
    for mapping_df in reversed(mappings[:-1]):
        joined_df = mapping_df.join(roots_df.toDF("root", "final"), "root", "left")
        roots_df = joined_df.select("node", F.coalesce("final", "root").alias("root"))
    return stage(roots_df, "roots")
