"""Group near-duplicate documents using an exact Jaccard similarity self-join on word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Build an inverted index and prune documents that share too few shingles to have a match.
3. Assign likely matches to bounded-size blocks around a hub, their most typical document. A large
   cluster spans many blocks, and its hub is replicated to each. A T-occurrence search within each
   block groups its documents into local components, each identified by a root.
4. Probe each document against every other block that may contain a match with a different root.
   Matches always share one of their rarest posting lists (prefix filtering), so no link is missed.
5. Compute the connected components of the resulting links.

Documents already known to be connected are not compared, so the cost of a near-duplicate cluster is
roughly linear in its size rather than quadratic.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    every,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from dockwind.llm.columns import pack_row, unpack_row
from dockwind.llm.divide_skip import Block
from dockwind.llm.groups import map_sorted_groups
from dockwind.llm.shingles import (
    POSTINGS_PER_BUCKET,
    build_shared_posting_lists,
    sketch_sets,
)
from dockwind.operators.components import connected_components
from dockwind.workspace import Materialiser, with_join_hint, scratch, written

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
DOCUMENTS_PER_BLOCK = 256


def group_near_duplicates(
    docs: DataFrame,
    threshold_percent: int = MIN_JACCARD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    *,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    bucket_postings: int = POSTINGS_PER_BUCKET,
) -> DataFrame:
    """Group near-duplicate documents, returning `n_shingles` and `component_id` for each `doc_id`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold_percent`. `component_id` is the smallest ID in the connected component.
    `block_documents` and `bucket_postings` control task size and do not affect the result.

    Text shorter than a shingle counts as one shingle. Null or blank text has no shingles and no
    links. Duplicate IDs are resolved by choosing the text with the lowest hash. Rows with a null ID
    cannot be linked and are omitted. Other columns are ignored.
    """
    duplicate_groups = _compute_duplicate_groups(
        docs, threshold_percent, shingle_words, block_documents, bucket_postings
    )
    return duplicate_groups.select(
        "doc_id", col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold_percent: int = MIN_JACCARD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one unchanged row for the smallest `doc_id` per group, plus all rows with a null ID."""
    duplicate_groups = _compute_duplicate_groups(
        docs, threshold_percent, shingle_words, DOCUMENTS_PER_BLOCK, POSTINGS_PER_BUCKET
    )
    return _select_one_row_per_document(
        docs, duplicate_groups, col("doc_id") == col("component_id")
    )


def _compute_duplicate_groups(
    docs: DataFrame,
    threshold_percent: int,
    shingle_words: int,
    block_documents: int,
    bucket_postings: int,
) -> DataFrame:
    if not 0 < threshold_percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    with scratch(docs.sparkSession) as materialize:
        docs_with_id = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
        sketches = materialize(sketch_sets(docs_with_id, shingle_words))
        doc_metadata = _with_representatives(sketches, materialize)
        distinct_docs = _select_one_row_per_document(
            docs_with_id, doc_metadata, col("doc_id") == col("representative")
        )
        posting_lists = build_shared_posting_lists(
            distinct_docs, sketches, shingle_words, bucket_postings
        )
        candidate_sets = materialize(
            _find_candidate_sets(
                posting_lists.join(doc_metadata, "doc_id"), threshold_percent
            )
        )

        block_assignments = _assign_blocks(candidate_sets, block_documents, materialize)
        local_components = materialize(
            _search_within_blocks(block_assignments, candidate_sets, threshold_percent)
        )
        primary_assignments = local_components.filter("NOT guest").drop("guest")
        cross_block_links = materialize(
            _search_across_blocks(
                _find_candidate_blocks(
                    primary_assignments, candidate_sets, threshold_percent, materialize
                ),
                primary_assignments,
                candidate_sets,
                threshold_percent,
            )
        )

        links = (
            local_components.filter("doc_id != root")
            .select("doc_id", "root")
            .union(cross_block_links)
        )
        components = connected_components(links.toDF("source", "target"))
        return written(
            doc_metadata.join(components, col("representative") == col("node"), "left")
            .withColumn("component_id", coalesce("component", "representative"))
            .drop("representative", "node", "component")
        )


def _with_representatives(sketches: DataFrame, materialize: Materialiser) -> DataFrame:
    """Return each ID with its row count and representative (smallest ID with the same shingles)."""
    min_hash_sketch = F.min(struct("text_hash", "size", "digest"))
    doc_metadata = (
        sketches.groupBy("doc_id")
        .agg(min_hash_sketch.alias("own"), count("*").alias("rows"))
        .select("doc_id", "rows", "own.*")
    )
    duplicate_digests = materialize(
        doc_metadata.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return materialize(
        doc_metadata.join(duplicate_digests, "digest", "left")
        .withColumn("representative", coalesce("first", "doc_id"))
        .drop("digest", "first", "copies")
    )


def _select_one_row_per_document(
    docs: DataFrame, doc_metadata: DataFrame, predicate: Column
) -> DataFrame:
    """Select one row per document matching `predicate`. Only duplicate IDs are aggregated."""
    is_duplicate_id = col("rows") > 1
    rows = pack_row(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    excluded_ids = with_join_hint(
        doc_metadata.filter(is_duplicate_id | ~predicate).select("doc_id")
    )
    duplicate_keys = with_join_hint(
        doc_metadata.filter(is_duplicate_id & predicate).select("doc_id", "text_hash")
    )
    deduplicated_rows = (
        rows.join(duplicate_keys, ["doc_id", "text_hash"], "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", xxhash64(col("row").cast("string"))).alias("row"))
    )
    unique_rows = rows.join(excluded_ids, "doc_id", "left_anti")
    return unpack_row(unique_rows.select("row").union(deduplicated_rows.select("row")))


def _find_candidate_sets(posting_lists: DataFrame, threshold_percent: int) -> DataFrame:
    """Return documents that share enough shingles to have a match, with their posting `lists`.

    Lists follow a global order, rarest first; `rest` is the suffix sum of weights in that order.
    `novelty` is the mean reciprocal document frequency of a document's shingles. It is lowest for
    the original document in a near-duplicate cluster.
    """
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(desc("length"), "list")
    shared_weight = F.sum("weight")
    inverse_frequency_sum = (
        col("size") - shared_weight + F.sum(col("weight") / col("length"))
    )
    return (
        posting_lists.withColumn("rest", shared_weight.over(frequency_desc_window))
        .groupBy("doc_id", "size")
        .agg(
            shared_weight.alias("shared"),
            (inverse_frequency_sum / col("size")).alias("novelty"),
            collect_list(struct("list", "length", "weight", "rest")).alias("lists"),
        )
        .filter(100 * col("shared") >= threshold_percent * col("size"))
    )


def _assign_blocks(
    candidate_sets: DataFrame, block_documents: int, materialize: Materialiser
) -> DataFrame:
    """Assign each document a primary `block`, and add hub replicas flagged as `guest`.

    A document's hub is the lowest-novelty document in its mid-frequency posting lists, which
    represent neither its own edits nor boilerplate. Any other choice of hub would give the same
    result but require more cross-block probes.
    """
    postings = candidate_sets.select("doc_id", "shared", "novelty", inline("lists"))
    hubs = materialize(
        postings.groupBy("list").agg(F.min(struct("novelty", "doc_id")).alias("hub"))
    )
    mid_frequency_postings = postings.filter(
        "rest > 0.4D * shared AND rest - weight < 0.6D * shared"
    )
    salt = pmod(xxhash64("doc_id"), ceil(col("length") / block_documents))
    assignments = materialize(
        mid_frequency_postings.join(hubs, "list")
        .groupBy("doc_id")
        .agg(F.min("hub")["doc_id"].alias("hub"), F.max("length").alias("length"))
        .select("doc_id", "hub", xxhash64("hub", salt).alias("block"))
    )
    hub_assignments = assignments.groupBy("hub", "block").agg(
        every(expr("doc_id != hub")).alias("guest")
    )
    primary_assignments = assignments.select(
        "doc_id", "block", lit(False).alias("guest")
    )
    return primary_assignments.union(hub_assignments.filter("guest"))


def _with_posting_lists(df: DataFrame, candidate_sets: DataFrame) -> DataFrame:
    flattened_sets = candidate_sets.selectExpr(
        "doc_id", "size", "novelty", "lists.list AS lists", "lists.weight AS weights"
    )
    return df.join(flattened_sets, "doc_id").repartition("block")


def _search_within_blocks(
    block_assignments: DataFrame, candidate_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Label each assignment with its `root`, the lowest-novelty document in its local component."""

    def search_block(rows: Iterable) -> Iterator[tuple]:
        block = Block(rows, threshold_percent)
        members = block.members
        search_order = sorted(
            range(len(members)), key=lambda k: (members[k].novelty, members[k].doc_id)
        )
        ranks = np.argsort(search_order)
        labels = ranks.copy()
        for rank, query_index in enumerate(search_order):
            candidate_mask = (ranks > rank) & (labels != labels[query_index])
            if not candidate_mask.any():
                continue
            for match_index in block.similar_to(members[query_index], candidate_mask):
                merge_mask = (labels == labels[query_index]) | (
                    labels == labels[match_index]
                )
                labels[merge_mask] = labels[merge_mask].min()
                candidate_mask &= ~merge_mask
        for member, label in zip(members, labels):
            root = members[search_order[label]]
            yield member.doc_id, member.block, member.guest, root.doc_id, root.novelty

    schema = (
        "doc_id bigint, block bigint, guest boolean, root bigint, root_novelty double"
    )
    return map_sorted_groups(
        _with_posting_lists(block_assignments, candidate_sets),
        ["block", "doc_id"],
        search_block,
        schema,
    )


def _find_candidate_blocks(
    primary_assignments: DataFrame,
    candidate_sets: DataFrame,
    threshold_percent: int,
    materialize: Materialiser,
) -> DataFrame:
    """For each document, find other blocks that may contain a match with a lower-ranked root.

    The overlap of two documents is bounded by either one's `rest` at their rarest shared list,
    which gives an upper bound (`reach`) on the size of a match. The root of a large cluster ranks
    lowest, so outside documents probe its blocks and its own members are not replicated.
    """
    prefixes = materialize(
        candidate_sets.select("doc_id", "size", inline("lists"))
        .filter(100 * col("rest") >= threshold_percent * col("size"))
        .join(primary_assignments, "doc_id")
        .selectExpr(
            "list",
            "doc_id",
            "block",
            "size",
            f"rest * {100 + threshold_percent} div {threshold_percent} - size AS reach",
            "struct(root_novelty, root) AS rank",
        )
    )
    bound_aggs = (
        F.min("rank").alias("least_rank"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    may_match = expr("least_rank < rank AND least_size <= reach AND size <= most_reach")
    global_bounds = materialize(prefixes.groupBy("list").agg(*bound_aggs))
    block_bounds = materialize(
        prefixes.groupBy("list", col("block").alias("visited")).agg(*bound_aggs)
    )
    candidate_prefixes = materialize(
        prefixes.join(global_bounds, "list").filter(may_match).select(*prefixes.columns)
    )
    return materialize(
        candidate_prefixes.join(block_bounds, "list")
        .filter(may_match & (col("visited") != col("block")))
        .select("doc_id", col("visited").alias("block"), "rank.root")
        .distinct()
    )


def _search_across_blocks(
    probes: DataFrame,
    primary_assignments: DataFrame,
    candidate_sets: DataFrame,
    threshold_percent: int,
) -> DataFrame:
    """Return pairs of roots with matching documents, streaming probe rows through each block."""

    def probe_block(rows: Iterable) -> Iterator[tuple]:
        join_sides = groupby(rows, attrgetter("visiting"))
        block = Block(next(join_sides)[1], threshold_percent)
        roots = np.array([member.root for member in block.members])
        for root, probe_rows in groupby(next(join_sides)[1], attrgetter("root")):
            unlinked_mask = roots != root
            for probe_row in probe_rows:
                candidate_mask = unlinked_mask.copy()
                for match_index in block.similar_to(probe_row, candidate_mask):
                    unlinked_mask &= roots != roots[match_index]
                    candidate_mask &= unlinked_mask
                    yield root, roots[match_index]

    build_side = primary_assignments.join(
        probes.select("block").distinct(), "block", "left_semi"
    )
    block_rows = build_side.select(
        "doc_id", "block", "root", lit(False).alias("visiting")
    ).union(probes.select("doc_id", "block", "root", lit(True)))
    sort_cols = ["block", "visiting", "root"]
    return map_sorted_groups(
        _with_posting_lists(block_rows, candidate_sets),
        sort_cols,
        probe_block,
        "root bigint, other bigint",
    )
