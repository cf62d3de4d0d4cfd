"""Exact n-gram Jaccard self-join using vertical partitioning (based on Rong et al., 2017).

The overlap of two sets is computed per fragment of the shingle ordering, then summed per pair.
Candidate pairs come from *posting lists*: the sets whose prefixes contain a given shingle. Posting
lists are never truncated, and clustering avoids expanding them into all pairs: members are first
compared with a pivot, then only with members of other components that pass the pruning filters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from kerbflow.llm.components import merge_components, with_component_root
from kerbflow.llm.corpus import ROW_KEY_COLUMNS, row_key, select_texts
from kerbflow.llm.shingle_sets import (
    SIGNATURE_LONGS,
    SimilarityConfig,
    build_prefix_index,
    summarise_sets,
)
from kerbflow.llm.tables import materialize_lookup, materialize

# Long posting lists are compared in tiles of roughly this many members per side.
TILE_MEMBERS = 512

_DIGEST_COLUMNS = ["digest_low", "digest_high"]


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row, with ``n_shingles`` and ``component_id``, the component's minimum
    ``doc_id``. ``kept`` flags exactly one row per component, which has that id. Identical sets are
    deduplicated before the join. Comparing shingles by 64-bit hash is the only approximation.

    Null texts and texts without words have no shingles and never match. Duplicate rows match each
    other. Rows with null ids match normally, but ``component_id`` is null only if every id in the
    component is null.
    """
    rows, sets, index = _deduplicate_sets(docs, similarity)
    sets = materialize(
        with_component_root(
            sets, _find_connected_components(index, similarity), "set_id", "root"
        )
    )
    representatives = materialize(
        sets.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    return _with_representatives(
        rows, sets.drop("leader").join(representatives, "root")
    ).select(
        *ROW_KEY_COLUMNS,
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        (col("leader.row") == col("row")).alias("kept"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join and return class memberships and the links between classes.

    A class groups rows with identical shingle sets. Each member has a ``class_id`` (the class's
    minimum ``doc_id``) and ``n_links`` (the number of other rows it matches, including duplicates).
    Each link has ``class_a``, ``class_b`` and their ``jaccard`` similarity.

    Nulls, empty texts and duplicates are handled as in ``cluster_near_duplicates``. Prefer that
    function if clusters are enough: the number of links grows quadratically with cluster size.
    """
    rows, sets, index = _deduplicate_sets(docs, similarity)
    candidates = _cross_component_pairs(
        index.withColumn("root", col("set_id")), similarity
    )
    links = _links_among(materialize(candidates), index, similarity)
    for side in "ab":
        classes = sets.select("set_id", "leader.doc_id", "copies")
        links = links.join(classes.toDF(side, f"class_{side}", f"copies_{side}"), side)
    links = materialize(
        links.withColumn("jaccard", expr("overlap / (sizes - overlap)"))
    )

    match_counts = links.selectExpr(
        "stack(2, a, copies_b, b, copies_a) AS (set_id, partners)"
    )
    match_counts = match_counts.groupBy("set_id").agg(
        F.sum("partners").alias("partners")
    )
    members = _with_representatives(
        rows, sets.join(match_counts, "set_id", "left")
    ).select(
        *ROW_KEY_COLUMNS,
        "n_shingles",
        col("leader.doc_id").alias("class_id"),
        (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links"),
    )
    return members, links.select("class_a", "class_b", "jaccard")


def _deduplicate_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Return all rows, the distinct shingle sets that may have a match, and their prefix index."""
    texts = select_texts(docs)
    rows = summarise_sets(texts, similarity)
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
    sets = rows.filter("may_link").groupBy(*_DIGEST_COLUMNS)
    sets = sets.agg(
        F.min(_representative_sort_key()).alias("leader"), count("*").alias("copies")
    )
    sets = materialize(sets.withColumn("set_id", col("leader.row")))

    representative_keys = materialize_lookup(
        sets.select("set_id", "leader.*").select("set_id", row_key())
    )
    representative_texts = texts.select(row_key(), "text").join(
        representative_keys, "row_key"
    )
    representative_texts = representative_texts.select("set_id", "text").dropDuplicates(
        ["set_id"]
    )
    return rows, sets, materialize(build_prefix_index(representative_texts, similarity))


def _representative_sort_key() -> Column:
    """Build the sort key (by id, nulls last) whose minimum selects a group's representative."""
    return struct(isnull("doc_id").alias("unnamed"), *ROW_KEY_COLUMNS, "row")


def _with_representatives(rows: DataFrame, sets: DataFrame) -> DataFrame:
    singletons = rows.filter("NOT may_link").withColumn(
        "leader", _representative_sort_key()
    )
    return (
        rows.filter("may_link")
        .join(sets, _DIGEST_COLUMNS)
        .unionByName(singletons, allowMissingColumns=True)
    )


def _find_connected_components(
    index: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pivot_pairs = materialize(_pivot_candidate_pairs(index, similarity))
    roots = merge_components(_links_among(pivot_pairs, index, similarity))
    sets = materialize(
        with_component_root(index.drop("segments"), roots, "set_id", "root")
    )
    remaining_pairs = _cross_component_pairs(sets, similarity).join(
        pivot_pairs, ["a", "b"], "left_anti"
    )
    return merge_components(
        _links_among(materialize(remaining_pairs), index, similarity), roots
    )


def _links_among(
    pairs: DataFrame, index: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sum per-fragment overlaps and return the ``pairs`` that meet the Jaccard threshold."""

    def explode_segments(side: str) -> DataFrame:
        exploded = posexplode("segments").alias("fragment", f"of_{side}")
        return index.select(col("set_id").alias(side), exploded).filter(
            size(f"of_{side}") > 0
        )

    joined = pairs.join(explode_segments("a"), "a").join(
        explode_segments("b"), ["b", "fragment"]
    )
    partial_overlap = size(array_intersect("of_a", "of_b"))
    overlaps = joined.groupBy("a", "b", "sizes").agg(
        F.sum(partial_overlap).alias("overlap")
    )
    return materialize(
        overlaps.filter(
            _meets_jaccard_threshold(col("overlap"), col("sizes"), similarity)
        )
    )


def _pivot_candidate_pairs(index: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each posting list member with its pivot, the member with the fewest rarer shingles."""
    postings = index.select("set_id", "n_shingles", inline("prefix"))
    pivot_sort_key = shiftleft(col("n_shingles") - col("rest"), 32) + F.hash("set_id")
    pivot_columns = (
        min_by(name, pivot_sort_key).alias(name)
        for name in ("set_id", "n_shingles", "rest")
    )
    pivots = postings.groupBy("shingle").agg(
        count("*").alias("members"), *pivot_columns
    )
    candidates = postings.alias("x").join(
        materialize(pivots.filter("members > 1")).alias("y"), "shingle"
    )
    return _distinct_pairs(
        candidates.filter("x.set_id != y.set_id").filter(
            _passes_positional_filter(similarity)
        )
    )


def _cross_component_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return all candidate pairs that share a posting list but belong to different components.

    At least one set in each pair is outside the list's largest component, so the left side of the
    join can exclude that component.
    """
    postings = sets.select(
        "set_id", "n_shingles", "signature", "root", inline("prefix")
    )
    shingle_stats = postings.groupBy("shingle", "root").count().groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        max_by("root", "count").alias("main_root"),
        ceil((F.sum("count") - F.max("count")) / TILE_MEMBERS).alias("tile_rows"),
        ceil(F.sum("count") / TILE_MEMBERS).alias("tile_columns"),
    )
    postings = materialize(
        postings.join(materialize(shingle_stats.filter("tile_rows > 0")), "shingle")
    )

    def assign_tiles(
        rows: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        rows = rows.withColumn(
            hashed_axis, pmod(xxhash64("set_id"), col(f"{hashed_axis}s"))
        )
        return rows.withColumn(
            replicated_axis, explode(sequence(lit(0), col(f"{replicated_axis}s") - 1))
        )

    left = assign_tiles(
        postings.filter("root != main_root"), "tile_row", "tile_column"
    ).alias("x")
    right = assign_tiles(postings, "tile_column", "tile_row").alias("y")
    candidates = left.join(right, ["shingle", "tile_row", "tile_column"])
    candidates = candidates.filter("y.root = y.main_root OR x.root < y.root").filter(
        _passes_positional_filter(similarity)
    )
    return _distinct_pairs(candidates.filter(_passes_signature_filter(similarity)))


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    id_columns = ("x.set_id", "y.set_id")
    pair = least(*id_columns).alias("a"), greatest(*id_columns).alias("b")
    return candidates.select(*pair, _pair_size_sum().alias("sizes")).distinct()


def _passes_positional_filter(similarity: SimilarityConfig) -> Column:
    """Check the positional bound: two sets share no shingle rarer than their first common one."""
    return _meets_jaccard_threshold(
        least("x.rest", "y.rest"), _pair_size_sum(), similarity
    )


def _passes_signature_filter(similarity: SimilarityConfig) -> Column:
    """Check the signature bound: each differing bit implies a shingle found in only one set."""
    hamming_terms = (
        f"bit_count(x.signature[{i}] ^ y.signature[{i}])"
        for i in range(SIGNATURE_LONGS)
    )
    return _meets_jaccard_threshold(
        (_pair_size_sum() - expr(" + ".join(hamming_terms))) / 2,
        _pair_size_sum(),
        similarity,
    )


def _pair_size_sum() -> Column:
    return col("x.n_shingles") + col("y.n_shingles")


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, similarity: SimilarityConfig
) -> Column:
    return 100 * overlap >= similarity.percent * (size_sum - overlap)
