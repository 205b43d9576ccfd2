"""Exact Jaccard similarity self-join on documents' word shingles, using signature trees.

1. Count shingle frequencies across the corpus. A set can only match sets that share one of its few
   rarest shingles, its *prefix*, so documents whose prefix shingles occur nowhere else are pruned.
2. Deduplicate identical sets into one *node*, keyed by the first of their documents.
3. Partition nodes into trees of bounded size. Likely matches share a blocking key (the ``home``
   column), and therefore a tree.
4. Pair up trees whose prefixes overlap and whose root bounds allow a match. A task traverses each
   candidate pair and returns a spanning forest and link counts, never the matching pairs.
5. Merge the forests into connected components.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from labelflow.cluster import files
from labelflow.cluster.joins import join_lookup
from labelflow.cluster.session import unless_set
from labelflow.cluster.sizing import SizedFrame, stage, store
from labelflow.errors import SettingsError
from labelflow.llm import corpus, ragged, tasks
from labelflow.llm.components import connected_components, find_component_roots
from labelflow.llm.shards import FrequencyLookup, Shards
from labelflow.llm.signature_tree import (
    TreeLevel,
    build_bitmaps,
    meets_jaccard_threshold,
    find_similar_leaf_pairs,
)
from labelflow.llm.words import Words, hash_sequences, hash_windows

TREE_SETS = 512

# Sets with more tokens than this count as multiple sets towards a tree's capacity.
_TOKENS_PER_SET = 512
_UNASSIGNED_COMPONENT = 0
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PROFILE_SCHEMA = (
    "doc_id long, row_hash long, n_shingles long, "
    "digest binary, home long, prefix array<long>, tokens binary"
)
_NODE_TYPE = "struct<is_last: boolean, doc_id: long, row_hash: long>"
_FOREST_SCHEMA = f"node {_NODE_TYPE}, root {_NODE_TYPE}, n_links long"


@dataclass(frozen=True)
class Similarity:
    """Settings for linking documents whose shingle Jaccard index is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise SettingsError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly on it."""
        return Fraction(self.threshold).limit_denominator(10**6)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    hashes = words.hashes()
    starts = words.offsets[:-1]
    counts = np.diff(words.offsets)
    shingles = hash_windows(hashes, "1" * width)
    is_short = (counts > 0) & (counts < width)
    shingles[starts[is_short]] = hash_sequences(
        hashes, starts[is_short], counts[is_short]
    )
    counts = np.where(is_short, 1, np.maximum(counts - width + 1, 0))
    shingles = shingles[ragged.concat_ranges(starts, counts)]
    offsets = ragged.lengths_to_offsets(counts)
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    unique_idx = ragged.run_offsets(shingles, ragged.parent_indices(counts))[:-1]
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)


def _choose_blocking_key(tokens: np.ndarray, counts: np.ndarray) -> int:
    """Return the smallest token of near-median frequency, avoiding rare edits and boilerplate."""
    median_count = counts[len(counts) // 2]
    return int(
        tokens[(2 * counts >= median_count) & (counts <= 2 * median_count)].min()
    )


def _build_profiles(
    docs: pa.Table, frequency_lookup: FrequencyLookup, width: int, ratio: Fraction
) -> tasks.Columns:
    """Compute each document's set size and, for match candidates, shared tokens (rarest first)."""
    tokens, offsets = _build_shingle_sets(tasks.get_column_array(docs, "text"), width)
    counts = frequency_lookup(tokens)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * ratio.numerator // ratio.denominator)
    prefix_sizes = ragged.segment_sums(counts > 1, offsets) - min_overlap + 1
    profiles = [(None,) * 4] * len(sizes)
    for i in np.flatnonzero((sizes > 0) & (prefix_sizes > 0)):
        span = slice(offsets[i], offsets[i + 1])
        digest = hashlib.sha256(tokens[span]).digest()
        order = np.argsort(counts[span], kind="stable")[
            np.count_nonzero(counts[span] == 1) :
        ]
        shared_tokens = tokens[span][order].view(np.int64)
        blocking_key = _choose_blocking_key(shared_tokens, counts[span][order])
        profiles[i] = (
            digest,
            blocking_key,
            shared_tokens[: prefix_sizes[i]],
            shared_tokens.tobytes(),
        )
    return docs["doc_id"], docs["row_hash"], sizes, *map(list, zip(*profiles))


def _traverse_trees(sets: pa.Table, ratio: Fraction) -> tasks.Columns:
    """Join two trees, or self-join one. Return each linked node, its component root and link count."""
    sets = sets.sort_by("node")
    token_bytes, offsets = ragged.flatten_bytes(tasks.get_column_array(sets, "tokens"))
    sizes = sets["n_shingles"].to_numpy()
    copy_counts = sets["copies"].to_numpy()
    is_left, is_right = (
        sets["tree"].to_numpy() == sets[s].to_numpy() for s in ("left", "right")
    )

    _, token_ids = np.unique(token_bytes.view(np.int64), return_inverse=True)
    set_idx = ragged.parent_indices(np.diff(offsets) // 8)
    is_shared = np.bincount(token_ids) > 1
    for side_mask in (is_left, is_right):
        is_shared &= np.bincount(token_ids, side_mask[set_idx]) > 0
    in_both_trees = is_shared[token_ids]
    bit_positions = (np.cumsum(is_shared) - 1)[token_ids[in_both_trees]]
    bitmaps = build_bitmaps(set_idx[in_both_trees], bit_positions, len(sets))

    size_order = np.argsort(sizes, kind="stable")
    left_idx = size_order[is_left[size_order]]
    right_idx = size_order[is_right[size_order]]
    left = TreeLevel(bitmaps[left_idx], sizes[left_idx], sizes[left_idx])
    right = (
        left
        if is_left.all()
        else TreeLevel(bitmaps[right_idx], sizes[right_idx], sizes[right_idx])
    )
    src, dst = find_similar_leaf_pairs(left, right, ratio)
    src, dst = left_idx[src], right_idx[dst]

    n_links = np.zeros(len(sets), np.int64)
    np.add.at(n_links, src, copy_counts[dst])
    np.add.at(n_links, dst, copy_counts[src])
    linked_idx = np.flatnonzero(n_links)
    roots = find_component_roots(len(sets), src, dst)
    return (
        sets["node"].take(linked_idx),
        sets["node"].take(roots[linked_idx]),
        n_links[linked_idx],
    )


def _node_key() -> Column:
    return struct(col("doc_id").isNull().alias("is_last"), "doc_id", "row_hash")


def _deduplicate_sets(profiles_df: DataFrame) -> SizedFrame:
    first_aggs = (
        first(name).alias(name) for name in ("n_shingles", "home", "prefix", "tokens")
    )
    sets_df = (
        profiles_df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(_node_key()).alias("node"), count(lit(1)).alias("copies"), *first_aggs
        )
    )
    return stage(
        sets_df.withColumn("n_shared", (length("tokens") / 8).cast("long")), "sets"
    )


def _find_skewed_blocks(sets_df: DataFrame, rows: int) -> SizedFrame:
    """Return the blocking keys that need more than one tree, with the tree count as ``parts``."""
    weight = greatest(col("n_shared") / _TOKENS_PER_SET, lit(1.0))
    blocks_df = sets_df.groupBy("home").agg(
        ceil(F.sum(weight) / TREE_SETS).alias("parts")
    )
    return stage(
        corpus.coalesce_by_row_count(blocks_df.filter(col("parts") > 1), rows), "homes"
    )


def _assign_trees(sets_df: DataFrame, skewed_blocks: SizedFrame) -> DataFrame:
    salt = pmod(xxhash64("digest"), coalesce("parts", lit(1)))
    salted_df = join_lookup(sets_df, skewed_blocks, ["home"], "left").withColumn(
        "part", salt
    )
    return salted_df.withColumn("tree", xxhash64("home", "part"))


def _find_candidate_tree_pairs(assigned_df: DataFrame, ratio: Fraction) -> DataFrame:
    """Return tree pairs that may contain a link, ignoring links within one precluster (``camp``).

    Uses positional filtering: if a prefix token is the first one two sets share, their overlap is
    at most the number of tokens from that position on. For each token, a tree's root records this
    upper bound (``reach``) and the smallest set size.
    """
    prefixes_df = assigned_df.select("*", posexplode("prefix").alias("place", "token"))
    bounds_df = prefixes_df.groupBy("token", "camp", "tree").agg(
        F.max(col("n_shared") - col("place")).alias("reach"),
        F.min("n_shingles").alias("smallest"),
        count(lit(1)).alias("sets"),
    )
    other_bounds_df = bounds_df.toDF(
        "token", *(f"other_{name}" for name in bounds_df.columns[1:])
    )
    cluster = col("camp")
    other_cluster = col("other_camp")
    max_overlap = least("reach", "other_reach")
    min_sizes = greatest("smallest", max_overlap), greatest(
        "other_smallest", max_overlap
    )
    return (
        bounds_df.join(
            other_bounds_df.select("token", "other_camp").distinct(), "token"
        )
        .filter(
            (cluster < other_cluster)
            | ((cluster == other_cluster) & (cluster == _UNASSIGNED_COMPONENT))
        )
        .join(other_bounds_df, ["token", "other_camp"])
        .filter((col("tree") != col("other_tree")) | (col("sets") > 1))
        .filter(meets_jaccard_threshold(max_overlap, *min_sizes, ratio))
        .select(least("tree", "other_tree"), greatest("tree", "other_tree"))
        .toDF("left", "right")
        .distinct()
    )


def _forests(
    assigned_df: DataFrame, tree_pairs_df: DataFrame, ratio: Fraction
) -> SizedFrame:
    exploded_df = tree_pairs_df.withColumn(
        "tree", explode(array_distinct(array("left", "right")))
    )
    sets_df = assigned_df.select("tree", "node", "n_shingles", "copies", "tokens").join(
        exploded_df, "tree"
    )
    schema = tasks.arrow_schema(_FOREST_SCHEMA)
    forests_df = sets_df.groupBy("left", "right").applyInArrow(
        lambda table: tasks.build_table(_traverse_trees(table, ratio), schema),
        _FOREST_SCHEMA,
    )
    return stage(forests_df, "forests")


def _precluster_skewed_blocks(
    sets_df: DataFrame, skewed_blocks: SizedFrame, ratio: Fraction
) -> DataFrame:
    """Assign each large component's sets a ``root``, precluster id (``camp``) and new blocking key.

    Each tree in a skewed block is first compared only with its parent in a binary heap layout. This
    takes linear time and connects most of a large group of near duplicates, whose members then need
    no further comparison with each other.
    """
    assigned_df = _assign_trees(sets_df, skewed_blocks).filter(col("parts").isNotNull())
    parent_tree = xxhash64("home", shiftright("part", 1))
    tree_pairs_df = assigned_df.select(
        col("tree").alias("left"), parent_tree.alias("right")
    ).distinct()
    members_df = connected_components(_forests(assigned_df, tree_pairs_df, ratio))
    large_components_df = (
        members_df.groupBy("root").count().filter(col("count") >= TREE_SETS // 2)
    )
    cluster_id = monotonically_increasing_id() + _UNASSIGNED_COMPONENT + 1
    clusters = stage(
        large_components_df.select("root", cluster_id.alias("camp")), "camps"
    )
    preclustered_df = sets_df.drop("camp").join(
        join_lookup(members_df, clusters, ["root"]), "node", "left"
    )
    return preclustered_df.withColumns(
        {
            "home": coalesce("camp", "home"),
            "camp": coalesce("camp", lit(_UNASSIGNED_COMPONENT)),
        }
    )


def jaccard_join(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = True
) -> DataFrame:
    """Link documents with similar word shingles and return one row per document.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer words than the
    shingle width becomes a single shingle. Null, empty and blank texts have no shingles and no
    links. The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the document's connected component, including its own), ``n_links`` (to other rows, including
    duplicates), ``is_first`` (in its component) and ``row_hash``.

    Null ids sort last, so ``component_id`` is null only if all ids in the component are null. Rows
    with the same id are ordered by a hash of their text. Exact duplicate rows link to each other
    and have identical output.

    Counting links takes time proportional to their number. With ``count_links=False``, ``n_links``
    is omitted and even a very large group of near duplicates is connected without enumerating all
    its links.
    """
    spark = docs.sparkSession
    width = similarity.shingle_words
    ratio = similarity.ratio
    profiles_df = Shards.of(docs).map_with_frequencies(
        lambda texts: _build_shingle_sets(texts, width)[0],
        partial(_build_profiles, width=width, ratio=ratio),
        _PROFILE_SCHEMA,
    )
    with files.scratch_scope():
        # The large upstream shuffle files are never read again once these results are staged.
        with unless_set(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
            profiles = stage(profiles_df, "profiles")
            unique_sets = _deduplicate_sets(profiles.frame)
        sets_df = unique_sets.frame.withColumn(
            "camp", lit(_UNASSIGNED_COMPONENT).cast("long")
        )
        skewed_blocks = _find_skewed_blocks(sets_df, unique_sets.rows)
        if should_precluster := skewed_blocks.rows and not count_links:
            sets_df = stage(
                _precluster_skewed_blocks(sets_df, skewed_blocks, ratio), "settled"
            ).frame
            skewed_blocks = _find_skewed_blocks(sets_df, unique_sets.rows)
        assigned_df = _assign_trees(sets_df, skewed_blocks)
        forests = _forests(
            assigned_df, _find_candidate_tree_pairs(assigned_df, ratio), ratio
        )
        if should_precluster:
            edges_df = forests.frame.unionByName(
                sets_df.select("node", "root"), allowMissingColumns=True
            )
            forests = replace(
                forests, frame=edges_df, rows=forests.rows + unique_sets.rows
            )

        link_counts_df = forests.frame.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        set_components = (
            unique_sets.frame.join(connected_components(forests), "node", "left")
            .join(link_counts_df, "node", "left")
            .select(
                "digest",
                coalesce("root", "node").alias("root"),
                (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
            )
        )
        set_components = stage(
            corpus.coalesce_by_row_count(set_components, unique_sets.rows), "classes"
        )
        doc_digests_df = profiles.frame.select(
            "doc_id", "row_hash", "n_shingles", "digest"
        )
        singletons_df = doc_digests_df.filter(col("digest").isNull())
        doc_components_df = doc_digests_df.join(
            set_components.frame, "digest"
        ).unionByName(
            singletons_df.withColumns({"root": _node_key(), "n_links": lit(0)})
        )
        result_df = doc_components_df.select(
            "doc_id",
            "n_shingles",
            col("root.doc_id").alias("component_id"),
            *(["n_links"] if count_links else []),
            (col("root") == _node_key()).alias("is_first"),
            "row_hash",
        )
        path = files.app_scoped_path(spark, "components")
        return store(corpus.coalesce_by_row_count(result_df, profiles.rows), path).frame


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the first document of each :func:`jaccard_join` component, with all its columns.

    Texts without words never match and are all kept. Otherwise, rows with the same id and text are
    deduplicated to one.
    """
    components_df = jaccard_join(docs, similarity, count_links=False).filter(
        col("n_shingles") > 0
    )
    key_counts_df = components_df.groupBy("doc_id", "row_hash", "is_first").count()
    duplicate_keys = stage(
        key_counts_df.filter(~col("is_first") | (col("count") > 1)),
        "surplus",
        repeated=count_if("is_first"),
    )
    unique_df = corpus.filter_by_doc_keys(docs, duplicate_keys, "left_anti")
    if not duplicate_keys.figures["repeated"]:
        return unique_df
    repeated_df = corpus.filter_by_doc_keys(
        docs,
        duplicate_keys.derived(duplicate_keys.frame.filter("is_first")),
        "left_semi",
    )
    keyed_df = repeated_df.select(
        corpus.doc_id(), corpus.row_hash(), struct("*").alias("row")
    )
    deduplicated_df = keyed_df.groupBy("doc_id", "row_hash").agg(
        first("row").alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))
