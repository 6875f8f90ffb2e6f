"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each representative is indexed by the (coordinate, value) tokens of its signature. Prefix
   filtering applies: with tokens sorted by ascending frequency, two documents that share enough
   tokens must share one in a short prefix of both.
3. Documents that share posting lists are grouped into tiles of bounded size. A task merges the
   posting lists of its tile, counts collisions, and verifies the pairs above the match threshold
   against their full shingle sets.
4. The verified edges are resolved into connected components.

Candidate pairs are never shuffled: a task emits at most one edge per document. Tiling runs in two
passes. The first is linear in the number of documents and connects most of a large near-duplicate
group. The second covers every pair in a posting list that is not yet compared or connected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    ifnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.frames import with_passthrough_columns, restore_passthrough_columns
from fleetpulse.llm.minhash import SimilarityConfig, merge_component_labels
from fleetpulse.llm.texts import iter_utf8, limit_arrow_batch_size
from fleetpulse.operators.skew import salted_join
from fleetpulse.session import staged

# A slice holds about `slice_docs` documents, and fewer if they have more shingles than this.
_TYPICAL_SHINGLE_COUNT = 2048

# Up to this many documents per neighbourhood are replicated to all its slices to connect them.
_NUM_REPRESENTATIVES = 8

_MEMBER_COUNT_SQL = "count(*) AS members"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_docs: int = 512,
) -> DataFrame:
    """Group near duplicates in `docs` (doc_id, text). Return doc_id, n_shingles, component_id, kept.

    `component_id` is the smallest id in the connected component, and only that document is `kept`.
    Words are compared after ASCII lowercasing. A text shorter than one shingle counts as a single
    shingle; a null or blank text has none and matches nothing. Rows that share an id count as one
    document, using the text with the most shingles. Rows with a null id are dropped.
    `slice_docs` controls task size and does not affect the result.
    """
    return _assign_duplicate_groups(docs, similarity, slice_docs).drop("text_hash")


def remove_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_docs: int = 512,
) -> DataFrame:
    """Return one row per document kept by `find_near_duplicates`, plus all rows with a null id."""
    kept_docs = _assign_duplicate_groups(docs, similarity, slice_docs).filter("kept")
    key_cols = ["doc_id", "text_hash"]
    kept_rows = with_passthrough_columns(docs, *_document_key()).join(
        kept_docs, key_cols, "semi"
    )
    row_number = F.row_number().over(Window.partitionBy(key_cols).orderBy(*key_cols))
    deduplicated = kept_rows.withColumn("repeat", row_number).filter("repeat = 1")
    return restore_passthrough_columns(deduplicated).union(
        docs.filter("doc_id IS NULL")
    )


def _document_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, slice_docs: int
) -> DataFrame:
    texts = (
        limit_arrow_batch_size(docs)
        .filter("doc_id IS NOT NULL")
        .select(*_document_key(), "text")
    )
    sketches = staged(_compute_sketches(texts, similarity))
    largest_sketch = F.max(struct("n_shingles", "fingerprint", "text_hash")).alias(
        "chosen"
    )
    documents = (
        sketches.groupBy("doc_id").agg(largest_sketch).select("doc_id", "chosen.*")
    )
    first_doc_aggs = [
        min_by(name, "doc_id").alias(name)
        for name in ("doc_id", "text_hash", "n_shingles")
    ]
    shingle_sets = staged(
        documents.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(*first_doc_aggs, expr(_MEMBER_COUNT_SQL))
    )

    weight = greatest(col("n_shingles") / _TYPICAL_SHINGLE_COUNT, lit(1)) / slice_docs
    prefixes = _compute_prefixes(sketches, shingle_sets, similarity.min_matches).join(
        shingle_sets.select("doc_id", "text_hash", weight.alias("weight")), "doc_id"
    )
    candidates = staged(prefixes.join(texts, ["doc_id", "text_hash"]).drop("text_hash"))
    components = _find_candidate_components(candidates, similarity)

    groups = shingle_sets.join(
        components, shingle_sets.doc_id == components.node, "left"
    ).select("fingerprint", ifnull("component", "doc_id").alias("component"))
    component_id = ifnull("component", "doc_id")
    return salted_join(
        documents, groups, "fingerprint", "doc_id", "left", shingle_sets
    ).select(
        *("doc_id", "text_hash", "n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set `fingerprint` and MinHash `signature`."""

    def compute_sketch(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        fingerprint = xxh3_128_digest(shingles) if len(shingles) else None
        return len(shingles), fingerprint, similarity.signature(shingles)

    @arrow_udf("n_shingles long, fingerprint binary, signature array<long>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        signature_type = pa.list_(pa.int64())
        result_type = pa.struct(
            dict(
                n_shingles=pa.int64(), fingerprint=pa.binary(), signature=signature_type
            )
        )
        return pa.array(list(map(compute_sketch, iter_utf8(texts))), result_type)

    key_cols = ["doc_id", "text_hash"]
    return texts.select(*key_cols, sketch_udf("text").alias("sketch")).select(
        *key_cols, "sketch.*"
    )


def _compute_prefixes(
    sketches: DataFrame, shingle_sets: DataFrame, min_matches: int
) -> DataFrame:
    """Compute each representative's `prefix`: all but its `min_matches` - 1 most frequent tokens.

    Tokens that occur only once are not indexed, so most documents have no prefix.
    """
    token = explode("signature").alias("token")
    shared_tokens = staged(
        sketches.select(token)
        .groupBy("token")
        .agg(expr(_MEMBER_COUNT_SQL))
        .filter("members > 1")
    )
    postings = sketches.join(shingle_sets, ["doc_id", "text_hash"], "semi").select(
        "doc_id", token
    )
    tokens_by_frequency = sort_array(collect_set(struct("frequency", "token")))["token"]
    return (
        salted_join(
            postings,
            shared_tokens.withColumn("frequency", col("members")),
            "token",
            "doc_id",
        )
        .groupBy("doc_id")
        .agg(tokens_by_frequency.alias("tokens"))
        .filter(size("tokens") >= min_matches)
        .select(
            "doc_id",
            F.slice("tokens", 1, size("tokens") - min_matches + 1).alias("prefix"),
        )
    )


def _find_candidate_components(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the connected components among `candidates` (doc_id, prefix, text, weight).

    `weight` is the fraction of a slice that the document occupies.
    """
    postings = candidates.select("doc_id", "weight", explode("prefix").alias("token"))
    min_doc_hash = F.min(xxhash64("doc_id")).alias("hub")
    posting_lists = staged(
        postings.groupBy("token")
        .agg(min_doc_hash, expr(_MEMBER_COUNT_SQL))
        .filter("members > 1")
    )

    # A document's neighbourhood (its blocking key) is the minimum doc_id hash across its posting
    # lists. Longer lists tend to have a smaller minimum, so their members span few neighbourhoods.
    doc_neighbourhoods = staged(
        salted_join(postings, posting_lists, "token", "doc_id")
        .groupBy("doc_id", "weight")
        .agg(F.min("hub").alias("neighbourhood"), collect_set("token").alias("tokens"))
    )
    assigned_docs, tile_assignments = _build_home_tiles(doc_neighbourhoods)
    components = connected_components(
        _links_in(tile_assignments, candidates, similarity)
    )
    remaining_edges = _links_in(
        _build_remaining_tiles(assigned_docs, components), candidates, similarity
    )
    return connected_components(
        remaining_edges.union(components.filter("node > component"))
    )


def _slice_count() -> Column:
    return ceil(F.sum("weight")).alias("slices")


def _slice_id() -> Column:
    return pmod(xxhash64("doc_id", "slices"), "slices")


def _explode_slices(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _build_home_tiles(doc_neighbourhoods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build first-pass tiles by partitioning neighbourhoods into slices.

    Returns the documents with their `home` tile, and the document-to-tile assignments.
    """
    bucket = pmod(xxhash64("doc_id"), lit(_NUM_REPRESENTATIVES))
    representatives = array(
        *(F.min(when(bucket == n, col("doc_id"))) for n in range(_NUM_REPRESENTATIVES))
    )
    neighbourhoods = staged(
        doc_neighbourhoods.groupBy("neighbourhood").agg(
            _slice_count(),
            array_compact(representatives).alias("envoys"),
            expr(_MEMBER_COUNT_SQL),
        )
    )
    sizes = neighbourhoods.select(
        "neighbourhood", "slices", "members", expr("members > 1 AS has_company")
    )
    assigned_docs = staged(
        salted_join(doc_neighbourhoods, sizes, "neighbourhood", "doc_id").withColumn(
            "home", struct("neighbourhood", _slice_id().alias("slice"))
        )
    )
    replicas = (
        neighbourhoods.filter("slices > 1")
        .select("neighbourhood", "envoys", _explode_slices("slices").alias("slice"))
        .select(explode("envoys"), struct("neighbourhood", "slice"))
    )
    tile_assignments = (
        assigned_docs.filter("has_company")
        .selectExpr("doc_id", "home AS tile")
        .union(replicas)
    )
    return assigned_docs, tile_assignments.withColumn("label", col("doc_id"))


def _build_remaining_tiles(
    assigned_docs: DataFrame, components: DataFrame
) -> DataFrame:
    """Build second-pass tiles for posting lists that span multiple home tiles and `components`.

    Their documents are grouped by `party`: a component of at least half a slice forms one group,
    and the remaining documents of a neighbourhood form another. A document is paired with every
    slice of the groups in its posting lists. Its own group is skipped if that is a component or
    was already compared within a single tile.
    """
    labelled_docs = staged(
        assigned_docs.join(
            components, assigned_docs.doc_id == components.node, "left"
        ).select(
            *("doc_id", "weight", "tokens", "home", expr("slices = 1 AS has_met")),
            ifnull("component", "doc_id").alias("label"),
        )
    )
    large_components = staged(
        labelled_docs.groupBy("label")
        .agg(expr("sum(weight) >= 0.5 AS is_large"), expr(_MEMBER_COUNT_SQL))
        .filter("is_large")
    )
    is_large = col("is_large").isNotNull()
    group_id = when(is_large, col("label")).otherwise(col("home.neighbourhood"))
    postings = salted_join(
        labelled_docs, large_components, "label", "doc_id", "left"
    ).select(
        *("doc_id", "weight", "label", "home"),
        struct(is_large.alias("is_component"), group_id.alias("name")).alias("party"),
        (is_large | col("has_met")).alias("knows_party"),
        explode("tokens").alias("token"),
    )
    is_unresolved_sql = "min(label) < max(label) AND min(home) < max(home) AS is_open"
    unresolved_lists = staged(
        postings.groupBy("token")
        .agg(
            collect_set("party").alias("parties"),
            expr(is_unresolved_sql),
            expr(_MEMBER_COUNT_SQL),
        )
        .filter("is_open")
    )
    target_groups = F.filter(
        array_distinct(flatten(collect_list("parties"))),
        lambda group: (group != col("party")) | ~col("knows_party"),
    )
    unresolved_docs = staged(
        salted_join(postings, unresolved_lists, "token", "doc_id")
        .groupBy("doc_id", "weight", "label", "party", "knows_party")
        .agg(target_groups.alias("hosts"))
    )

    group_sizes = staged(
        unresolved_docs.groupBy("party").agg(_slice_count(), expr(_MEMBER_COUNT_SQL))
    )
    probes = salted_join(unresolved_docs, group_sizes, "party", "doc_id").select(
        *("doc_id", "label"),
        struct("party", _slice_id().alias("slice")).alias("origin"),
        explode("hosts").alias("party"),
    )
    probes_by_group = unresolved_docs.select(explode("hosts").alias("party")).groupBy(
        "party"
    )
    assignments = salted_join(
        probes,
        group_sizes,
        "party",
        "doc_id",
        sizes=probes_by_group.agg(expr(_MEMBER_COUNT_SQL)),
    )
    tile = sort_array(array("origin", struct("party", "slice")))
    return assignments.withColumn("slice", _explode_slices("slices")).select(
        "doc_id", "label", tile.alias("tile")
    )


def _links_in(
    visits: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges (high, low) between labels, given tile assignments `visits` (doc_id, label, tile)."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        prefixes = tile["prefix"].to_numpy()
        merged_labels = merge_component_labels(
            labels, prefixes, iter_utf8(tile["text"]), similarity
        )
        high, first_indices = np.unique(labels, return_index=True)
        low = merged_labels[first_indices]
        return pa.table({"high": high[high > low], "low": low[high > low]})

    return (
        visits.join(candidates.select("doc_id", "prefix", "text"), "doc_id")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "high long, low long")
    )
