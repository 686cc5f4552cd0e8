"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Multiplying the document-by-shingle matrix by its transpose gives the overlap of every pair. Rows
are deduplicated, then assigned to size-bounded blocks with their likely matches. A tile (the
product of two blocks) is computed only if their prefixes overlap, and only for the candidate rows.
Each tile returns a spanning forest of its matches, so a group's pairs are never fully materialized.

A very large group of near-duplicates is first multiplied by its most central row, the pivot. Rows
that match the pivot are already connected through it, so the quadratic number of tiles between them
can be skipped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    reverse,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flightmill.llm.blocks import document_identity
from flightmill.llm.components import connected_components
from flightmill.llm.shingle_matrix import (
    PRODUCT_SCHEMA,
    build_shingle_matrix,
    multiply_tile,
)
from flightmill.llm.staging import stage_to_parquet
from flightmill.llm.texts import empty_if_null
from flightmill.operators.joins import lookup_join

# A pivot also covers near-duplicates that are missing up to this many of the group's lead shingles.
PIVOT_LEADS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: documents match at ``percent`` Jaccard similarity on ``width``-word shingles.

    Blocks are limited to roughly ``block_cells`` shingles and ``block_rows`` rows. These two
    settings affect performance only, never the result.
    """

    width: int = 5
    percent: int = 75
    block_cells: int = 1 << 18
    block_rows: int = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``identity``, ``n_shingles`` and the group's ``component_id`` for each row.

    Only A to Z are lowercased, and text shorter than the shingle width forms a single shingle. A
    group's id is the minimum identity in its connected component. ``count_links`` adds ``n_links``,
    the number of matching rows; this computes every tile, so it is quadratic in the group size.

    Text that is null or has no words has no shingles and no matches. Text is never truncated, and
    the threshold is inclusive. ``identity`` is ``doc_id``, or a surrogate key derived from the text
    if that is null; rows that share an identity are versions of one document and belong to the same
    group. Other columns are ignored, and empty input produces an empty result.
    """
    matrix = stage_to_parquet(
        build_shingle_matrix(docs, similarity.width, similarity.percent), "shingles"
    )
    product = _BlockMatrixProduct(matrix, similarity)
    shingle_sets = _distinct_shingle_sets(matrix)
    grouped_sets = shingle_sets.withColumn("pivot", lit(None).cast("long"))
    if not count_links:
        grouped_sets = product.around_pivots(shingle_sets)
    matches = product.of_meeting_blocks(grouped_sets)

    identity, root = col("identity"), col("root")
    pivot_edges = grouped_sets.select("identity", col("pivot").alias("root")).dropna()
    edges = matches.select("identity", "root").unionByName(pivot_edges)
    components = connected_components(
        edges.select(
            greatest(identity, root).alias("node"), least(identity, root).alias("root")
        ).unionByName(_link_exact_duplicates(matrix, shingle_sets))
    )
    result = matrix.join(
        components.withColumnRenamed("node", "identity"), "identity", "left"
    )
    columns = [
        "doc_id",
        "identity",
        "n_shingles",
        coalesce(root, identity).alias("component_id"),
    ]
    if count_links:
        result = result.join(_count_links(shingle_sets, matches), "content", "left")
        columns.append(zeroifnull("n_links").alias("n_links"))
    return result.select(*columns)


def deduplicate_by_similarity(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum identity in each group from :func:`find_near_duplicate_groups`.

    Among rows that share an identity, keep the one whose text sorts first. Preserves all columns.
    """
    is_canonical = F.min("component_id") == col("identity")
    groups = find_near_duplicate_groups(docs, similarity).groupBy("identity")
    identity_stats = groups.agg(is_canonical.alias("leads"), count("*").alias("rows"))
    duplicates = stage_to_parquet(
        identity_stats.where(~col("leads") | (col("rows") > 1)), "duplicates"
    )

    keyed_docs = docs.select(
        struct("*").alias("row"),
        document_identity().alias("identity"),
        empty_if_null("text").alias("text"),
    )
    deduplicated = lookup_join(
        keyed_docs, duplicates.select("identity"), ["identity"], "left_anti"
    ).select("row")
    multi_version_ids = duplicates.where("leads").select("identity")
    if not multi_version_ids.isEmpty():
        versions = lookup_join(
            keyed_docs, multi_version_ids, ["identity"], "left_semi"
        ).groupBy("identity")
        canonical_row = min_by("row", struct("text", to_json("row")))
        deduplicated = deduplicated.unionByName(
            versions.agg(canonical_row.alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _distinct_shingle_sets(matrix: DataFrame) -> DataFrame:
    """Return one row per distinct candidate shingle set, with its lead shingle as ``group``."""
    distinct_sets = matrix.groupBy("content").agg(
        count("*").alias("copies"),
        *(
            F.min(name).alias(name)
            for name in ("identity", "row", "n_shingles", "lead")
        ),
        first("prefix", ignorenulls=True).alias("prefix"),
    )
    candidates = distinct_sets.where(col("row").isNotNull())
    return stage_to_parquet(
        candidates.withColumn("group", col("prefix")[col("lead")]), "sets"
    )


def _link_exact_duplicates(matrix: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    canonical_ids = shingle_sets.where(col("copies") > 1).select(
        "content", col("identity").alias("root")
    )
    return matrix.join(canonical_ids, "content").select(
        col("identity").alias("node"), "root"
    )


def _count_links(shingle_sets: DataFrame, matches: DataFrame) -> DataFrame:
    match_counts = matches.groupBy("row").agg(F.sum("links").alias("links"))
    n_links = col("copies") - 1 + zeroifnull("links")
    link_counts = shingle_sets.join(match_counts, "row", "left").select(
        "content", n_links.alias("n_links")
    )
    return stage_to_parquet(link_counts, "link-counts")


@dataclass(frozen=True)
class _BlockMatrixProduct:
    """Computes products between row blocks of ``matrix``."""

    matrix: DataFrame
    similarity: SimilarityConfig

    def around_pivots(self, shingle_sets: DataFrame) -> DataFrame:
        """Regroup the sets in oversized groups and add the identity of any matching ``pivot``."""
        centrality = struct(F.size("prefix") - col("lead"), "row")
        lead_shingles = F.slice("prefix", col("lead").cast("int") + 1, PIVOT_LEADS)
        pivots = (
            shingle_sets.join(self._crowded(shingle_sets), "group")
            .withColumn("group", explode(lead_shingles))
            .groupBy("group")
            .agg(max_by(struct("row", "identity", "copies"), centrality).alias("pivot"))
        )
        pivots = stage_to_parquet(pivots, "pivots")
        if pivots.isEmpty():
            return shingle_sets.withColumn("pivot", lit(None).cast("long"))

        group_key = coalesce("pivot.row", "group")
        regrouped = shingle_sets.join(pivots, "group", "left").withColumn(
            "group", group_key
        )
        candidates = self._in_blocks(regrouped.where(col("pivot").isNotNull()))
        tile_keys = col("group").alias("left"), col("block").alias("right")
        tile_members = candidates.select(
            *tile_keys, "pivot.*", lit(True).alias("on_left")
        ).distinct()
        tile_members = tile_members.unionByName(
            candidates.select(
                *tile_keys, "row", "identity", "copies", lit(False).alias("on_left")
            )
        )
        pivot_matches = (
            self._of_tiles(tile_members).where(~col("on_left")).select("row", "links")
        )
        is_matched = col("links").isNotNull()
        grouped_sets = regrouped.join(pivot_matches, "row", "left").withColumns(
            {
                "group": xxhash64("group", is_matched),
                "pivot": when(is_matched, col("pivot.identity")),
            }
        )
        return stage_to_parquet(grouped_sets.drop("links"), "sets")

    def of_meeting_blocks(self, shingle_sets: DataFrame) -> DataFrame:
        """Multiply each block by itself and by the blocks that share a prefix shingle with it.

        Blocks with the same pivot form one cluster (``camp``) and are only compared across clusters.
        """
        block = col("block")
        has_no_pivot = col("pivot").isNull()
        blocked_sets = self._in_blocks(shingle_sets).withColumn(
            "camp", when(has_no_pivot, block).otherwise(col("group"))
        )
        member_cols = ["row", "identity", "copies"]
        cells = self._opening_cells(blocked_sets).select(
            *member_cols, "block", "camp", "shingle"
        )
        cells = stage_to_parquet(cells, "cells")
        inverted_index = stage_to_parquet(
            cells.groupBy("shingle").agg(collect_set("camp").alias("camps")), "camps"
        )
        other_clusters = array_except(flatten(collect_set("camps")), array("camp"))
        candidates = (
            cells.join(inverted_index, "shingle")
            .groupBy(*member_cols, "block", "camp")
            .agg(other_clusters.alias("others"))
            .select(*member_cols, "block", explode("others").alias("camp"))
            .join(
                stage_to_parquet(
                    cells.select("camp", block.alias("other")).distinct(), "blocks"
                ),
                "camp",
            )
        )

        def assign_tile(df: DataFrame, other_block: Column) -> DataFrame:
            left = least(block, other_block)
            right = greatest(block, other_block)
            on_left = (block <= other_block).alias("on_left")
            return df.select(
                left.alias("left"), right.alias("right"), *member_cols, on_left
            )

        has_multiple_rows = count("*").over(Window.partitionBy(block)) > 1
        diagonal_rows = (
            blocked_sets.where(has_no_pivot)
            .withColumn("in_company", has_multiple_rows)
            .where("in_company")
        )
        diagonal_tiles = assign_tile(diagonal_rows, block)
        return self._of_tiles(
            diagonal_tiles.unionByName(assign_tile(candidates, col("other")))
        )

    def _opening_cells(self, blocked_sets: DataFrame) -> DataFrame:
        """Return a row per prefix ``shingle`` that could be the first shared in a cross-cluster match.

        This is a positional filter: the overlap is bounded by the shingles remaining from that
        position, and must meet the threshold against the smallest set with the same shingle. Pages
        that share a template but each have too much unique content are therefore never compared.
        """
        percent = self.similarity.percent
        size = col("n_shingles")
        cells = blocked_sets.select(
            "*", posexplode(reverse("prefix")).alias("spare", "shingle")
        )
        shingle_stats = cells.groupBy("shingle").agg(
            (F.min("camp") < F.max("camp")).alias("contested"),
            F.min(size).alias("smallest"),
        )
        shared_shingles = shingle_stats.where("contested").select("shingle", "smallest")
        max_overlap = ceil(percent * size / 100) + col("spare")
        can_meet_threshold = (100 + percent) * max_overlap >= percent * (
            size + col("smallest")
        )
        return lookup_join(cells, shared_shingles, ["shingle"], "inner").where(
            can_meet_threshold
        )

    def _crowded(self, shingle_sets: DataFrame) -> DataFrame:
        """Return the groups too large for one block, with the required block count as ``parts``."""
        max_cells = self.similarity.block_cells
        max_rows = self.similarity.block_rows
        weight = F.sum(
            least(greatest("n_shingles", lit(max_cells // max_rows)), lit(max_cells))
        )
        block_counts = shingle_sets.groupBy("group").agg(
            ceil(weight / max_cells).alias("parts")
        )
        return stage_to_parquet(block_counts.where(col("parts") > 1), "crowded")

    def _in_blocks(self, shingle_sets: DataFrame) -> DataFrame:
        """Assign each set a ``block`` by hashing its group key, salted for oversized groups."""
        salt = pmod(xxhash64("row"), "parts")
        joined = shingle_sets.join(self._crowded(shingle_sets), "group", "left")
        return joined.withColumn("block", xxhash64("group", salt))

    def _of_tiles(self, tile_members: DataFrame) -> DataFrame:
        matrix_rows = self.matrix.select("row", "n_shingles", "shingles").dropna()
        tile_rows = lookup_join(matrix_rows, tile_members, ["row"], "inner")
        percent = self.similarity.percent
        schema = from_arrow_schema(PRODUCT_SCHEMA)
        tiles = tile_rows.groupBy("left", "right")
        return stage_to_parquet(
            tiles.applyInArrow(lambda tile: multiply_tile(percent, tile), schema),
            "tiles",
        )
