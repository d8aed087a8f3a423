"""Cluster near-duplicate documents into connected components without enumerating all pairs in a cluster.

1. Exact duplicates are collapsed into one *node*. Nodes that share a MinHash band go into the same LSH *bucket*.
2. Each node is compared with the hubs (most central nodes) of its buckets. This connects a cluster of near
   duplicates in time linear in its size.
3. Nodes that share a bucket but not yet a component are also compared, so no edge is missed. These pairs are
   pruned with exact bounds: prefix filtering on rare shingles for nodes in large buckets, then parity bitmaps.
   Very large buckets first merge components using growing samples, so few nodes need an exhaustive search.

Each comparison estimates similarity from b-bit signatures, then verifies it on the full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fenscope.llm.components import connected_components, relabel
from fenscope.llm.minhash import (
    SKETCH_SCHEMA,
    MinHash,
    symmetric_difference_lower_bound,
)
from fenscope.llm.tables import (
    ROW_KEY_COLUMNS,
    with_kernel_columns,
    join_null_safe,
    map_batches,
    row_key,
    save,
)
from fenscope.operators.frames import (
    broadcast_if_small,
    derive_columns,
    null_safe_join,
    project,
    summarise,
)

LARGE_BUCKET_THRESHOLD = 16

_BLOCK_NODES = 512
_FIRST_PARTNERS = 2048
_GROWTH_FACTOR = 4


def _select_with_row_key(docs: DataFrame, **columns: str) -> DataFrame:
    """Select the row key along with the given ``columns``."""
    return project(docs, **row_key(docs), **columns)


def _find_lsh_candidates(
    docs: DataFrame, nodes: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return the nodes that share an LSH band, with their ``buckets``, bucket size stats, ``text`` and ``parity``."""
    node_buckets = project(nodes, "node", bucket="explode(bands)")
    shared_buckets = summarise(node_buckets, ["bucket"], size="count(*)").filter(
        "size > 1"
    )
    members = join_null_safe(
        node_buckets, {"bucket": node_buckets["bucket"]}, shared_buckets, "inner"
    )
    node_stats = summarise(
        members,
        ["node"],
        buckets="collect_list(bucket)",
        centrality="sum(size)",
        crowd="max(size)",
    )
    candidates = save(
        node_stats.join(
            nodes.select("node", "n_shingles", "signature", "example.*"), "node"
        )
    )
    texts = _select_with_row_key(docs, text="binary(text)").join(
        broadcast_if_small(candidates.select(*ROW_KEY_COLUMNS)),
        ROW_KEY_COLUMNS,
        "left_semi",
    )
    with_text = candidates.join(
        summarise(texts, ROW_KEY_COLUMNS, text="first(text)"), ROW_KEY_COLUMNS
    ).drop("no_id", *ROW_KEY_COLUMNS)
    return save(
        with_kernel_columns(
            with_text, lambda: scheme.parity, "parity array<long>", "text"
        )
    )


def _confirmed(pairs: DataFrame, candidates: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the node pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
    for side in "ab":
        pairs = join_null_safe(
            pairs,
            {"node": pairs[side]},
            project(candidates, "node", **{f"text_{side}": "text"}),
        )
    return map_batches(pairs, scheme.confirm, "a long, b long")


def _pair_with_hubs(candidates: DataFrame, scheme: MinHash) -> DataFrame:
    """Pair each node with up to two of its buckets' hubs: the most central and the most similar."""
    members = project(
        candidates, "node", "signature", "centrality", bucket="explode(buckets)"
    )
    hubs = summarise(
        members, ["bucket"], hub="max(struct(centrality, node, signature))"
    )
    hub_pairs = join_null_safe(members, {"bucket": members["bucket"]}, hubs).filter(
        "node <> hub.node"
    )
    hub_pairs = derive_columns(
        hub_pairs, estimate=scheme.estimate("signature", "hub.signature")
    )
    likely_pairs = hub_pairs.filter(F.col("estimate") >= scheme.cutoff())
    best_hubs = summarise(
        likely_pairs,
        ["node"],
        hubs="array(max_by(hub.node, hub.centrality), max_by(hub.node, estimate))",
    )
    return project(best_hubs, a="node", b="explode(array_distinct(hubs))")


def _bucket_by_rare_shingles(
    large_bucket_nodes: DataFrame, scheme: MinHash
) -> DataFrame:
    """Assign nodes to one ``bucket`` per rare shingle, so that any two matching nodes share at least one.

    This is prefix filtering. With shingles ordered rarest first, the overlap of two sets is at most either set's
    ``remaining`` count at their first shared shingle. Shingles with too few remaining can therefore be pruned.
    """
    shingles = save(
        map_batches(
            large_bucket_nodes.select("node", "text"),
            scheme.shingle_rows,
            "node long, shingle long",
        )
    )
    shingle_counts = summarise(shingles, ["shingle"], holders="count(*)").filter(
        "holders > 1"
    )
    shared_shingles = join_null_safe(
        shingles, {"shingle": shingles["shingle"]}, shingle_counts, "inner"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    ranked = project(
        shared_shingles,
        "node",
        bucket="shingle",
        remaining=F.row_number().over(frequency_window),
    )
    members = ranked.join(
        large_bucket_nodes.select("node", "n_shingles", "component"), "node"
    )
    return members.filter(f"100L * remaining >= {scheme.percent} * n_shingles")


def _meets_jaccard_threshold(overlap: Column, sizes: Column, scheme: MinHash) -> Column:
    return (100 + scheme.percent) * overlap.cast("long") >= scheme.percent * sizes


def _filter_multi_component_buckets(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Keep members of multi-component buckets, adding the bucket's ``size`` and largest component (``main``)."""
    component_stats = summarise(
        members, ["bucket", "component"], n="count(*)", smallest="min(n_shingles)"
    )
    bucket_stats = summarise(
        component_stats,
        ["bucket"],
        parts="count(*)",
        main="max(struct(n, component)).component",
        smallest="min(smallest)",
        size="sum(n)",
        n_outside="sum(n) - max(n)",
    )
    mixed = join_null_safe(
        members,
        {"bucket": members["bucket"]},
        bucket_stats.filter("parts > 1"),
        "inner",
    )
    return save(
        mixed.filter(
            _meets_jaccard_threshold(
                F.col("remaining"), F.expr("n_shingles + smallest"), scheme
            )
        )
    )


def _merge_overlapping_buckets(
    mixed: DataFrame, scheme: MinHash, large_bucket_threshold: int
) -> DataFrame:
    """Merge each ``family`` of large buckets that share nodes, if doing so reduces the number of comparisons.

    Templated pages have no rare shingles, so they would otherwise be compared once per shared shingle.
    """
    large_buckets = mixed.filter(F.col("size") > large_bucket_threshold)
    if large_buckets.isEmpty():
        return mixed
    bucket_edges = project(
        large_buckets.join(summarise(large_buckets, ["node"], a="min(bucket)"), "node"),
        "a",
        b="bucket",
    )
    with_family = relabel(
        derive_columns(mixed, family="bucket"),
        "family",
        connected_components(bucket_edges),
    )
    member_columns = ["node", "component", "n_shingles"]
    comparisons_expr = "sum(IF(component = main, 0d, size))"
    nodes = summarise(
        with_family,
        ["family", *member_columns],
        remaining="max(remaining)",
        met=comparisons_expr,
    )
    component_stats = summarise(
        nodes, ["family", "component"], n="double(count(*))", met="sum(met)"
    )
    families_to_merge = save(
        summarise(
            component_stats, ["family"], saving="sum(met) - (sum(n) - max(n)) * sum(n)"
        ).filter("saving > 0")
    )
    unmerged = with_family.join(families_to_merge, "family", "left_anti").select(
        "bucket", *member_columns, "remaining"
    )
    merged = nodes.join(families_to_merge, "family", "left_semi").select(
        "family", *member_columns, "remaining"
    )
    return _filter_multi_component_buckets(save(unmerged.union(merged)), scheme)


def _pairs_across_components(
    mixed: DataFrame,
    candidates: DataFrame,
    scheme: MinHash,
    partners: int | None = None,
) -> DataFrame:
    """Return the candidate pairs that share a ``bucket`` but not a ``component``.

    At least one node of such a pair is outside the bucket's largest component, so only those nodes are used as
    probes. Large buckets are split into blocks, and the probes are replicated to each block to spread the join
    across tasks. If ``partners`` is set, probes are compared with a sample of about that many nodes per bucket.
    """
    sample_size_expr = partners or "size"

    def with_sketches(df: DataFrame) -> DataFrame:
        joined = df.join(candidates.select("node", "signature", "parity"), "node")
        return derive_columns(
            joined, blocks=f"ceil({sample_size_expr} / {_BLOCK_NODES})"
        )

    probes = mixed.filter("component <> main")
    targets = join_null_safe(
        mixed, {"bucket": mixed["bucket"]}, probes.select("bucket").distinct(), "inner"
    )
    if partners:
        targets = targets.filter(f"pmod(xxhash64({partners}, node), size) < {partners}")
    x = derive_columns(
        with_sketches(probes), block="explode(sequence(0, blocks - 1))"
    ).alias("x")
    y = derive_columns(
        with_sketches(targets), block="pmod(xxhash64(node), blocks)"
    ).alias("y")
    sizes = F.expr("x.n_shingles + y.n_shingles")
    pairs = x.join(y, F.expr("x.bucket <=> y.bucket AND x.block <=> y.block"))
    pairs = pairs.filter(
        f"y.component = y.main OR x.component {'<>' if partners else '<'} y.component"
    )
    pairs = pairs.filter(
        _meets_jaccard_threshold(F.least("x.remaining", "y.remaining"), sizes, scheme)
    )
    pairs = pairs.filter(
        _meets_jaccard_threshold(
            (sizes - symmetric_difference_lower_bound("x.parity", "y.parity")) / 2,
            sizes,
            scheme,
        )
    )
    pairs = pairs.filter(
        scheme.estimate("x.signature", "y.signature") >= scheme.cutoff()
    )
    return project(
        pairs, a="least(x.node, y.node)", b="greatest(x.node, y.node)"
    ).distinct()


def _merge_linked_components(
    mixed: DataFrame, labels: DataFrame, candidates: DataFrame, scheme: MinHash
) -> DataFrame:
    """Return ``labels`` updated with all matches found in the multi-component buckets of ``mixed``.

    If one in k pairs matches, a node joins its bucket's main component after about k comparisons, regardless of
    bucket size. The final pass is exhaustive, so the sampled passes before it only affect performance.
    """

    def search_and_merge(buckets: DataFrame, partners: int | None) -> DataFrame:
        pairs = _pairs_across_components(buckets, candidates, scheme, partners)
        return connected_components(_confirmed(pairs, candidates, scheme).union(labels))

    partners = _FIRST_PARTNERS
    while not (
        oversized_buckets := mixed.filter(
            f"size > {_GROWTH_FACTOR * partners} AND n_outside > {_FIRST_PARTNERS}"
        )
    ).isEmpty():
        labels, members = search_and_merge(oversized_buckets, partners), mixed.drop(
            "parts", "main", "smallest", "size", "n_outside"
        )
        mixed = _filter_multi_component_buckets(
            save(relabel(members, "component", labels)), scheme
        )
        partners *= _GROWTH_FACTOR
    return search_and_merge(mixed, None)


def _find_components(
    candidates: DataFrame, scheme: MinHash, large_bucket_threshold: int
) -> DataFrame:
    """Return the ``component`` label of each ``node`` that has a match."""
    initial_labels = connected_components(
        _confirmed(_pair_with_hubs(candidates, scheme), candidates, scheme)
    )
    labelled = relabel(
        derive_columns(candidates, component="node"), "component", initial_labels
    )
    shingle_buckets = _bucket_by_rare_shingles(
        labelled.filter(F.col("crowd") > large_bucket_threshold), scheme
    )
    # Nodes in large buckets are paired via rare shingles, so treat them as one component within band buckets.
    band_buckets = project(
        labelled,
        "node",
        "n_shingles",
        component=f"IF(crowd > {large_bucket_threshold}, -1, component)",
        remaining="n_shingles",
        bucket="explode(buckets)",
    )
    mixed = _filter_multi_component_buckets(
        save(band_buckets.unionByName(shingle_buckets)), scheme
    )
    return _merge_linked_components(
        _merge_overlapping_buckets(mixed, scheme, large_bucket_threshold),
        initial_labels,
        candidates,
        scheme,
    )


def _assign_canonical_docs(
    docs: DataFrame, scheme: MinHash, large_bucket_threshold: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, key (``own``) and component's minimum key (``keeper``)."""
    doc_key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        *(v.alias(k) for k, v in row_key(docs).items()),
    )
    keyed_docs = project(
        docs,
        "text",
        doc_id="bigint(doc_id)",
        own=doc_key,
        content="unhex(sha2(coalesce(text, ''), 256))",
    )
    sketches = save(
        with_kernel_columns(
            keyed_docs, lambda: scheme.sketch, SKETCH_SCHEMA, "text"
        ).drop("text")
    )
    sketch_aggs = {
        name: f"first({name})" for name in ("n_shingles", "signature", "bands")
    }
    nodes = summarise(
        sketches.filter("n_shingles > 0"),
        ["content"],
        example="min(own)",
        **sketch_aggs,
    )
    nodes = save(derive_columns(nodes, node="monotonically_increasing_id()"))

    labels = _find_components(
        _find_lsh_candidates(docs, nodes, scheme), scheme, large_bucket_threshold
    )
    labelled = relabel(
        project(nodes, "content", "example", component="node"), "component", labels
    )
    canonical_keys = summarise(labelled, ["component"], leader="min(example)")
    canonical_by_content = join_null_safe(
        labelled, {"component": labelled["component"]}, canonical_keys
    ).select("content", "leader")
    assignments = join_null_safe(
        sketches, {"content": sketches["content"]}, canonical_by_content
    )
    return project(
        assignments, "doc_id", "n_shingles", "own", keeper="coalesce(leader, own)"
    )


def find_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` is true when it equals
    the row's ``doc_id``. Null texts and texts without words never match. Each row is a separate document, even
    with a duplicate ``doc_id``, and null ids sort last. ``large_bucket_threshold`` is the bucket size above which
    prefix filtering is used; it only affects performance. Empty input gives empty output. Other columns are ignored.
    """
    assignments = derive_columns(
        _assign_canonical_docs(docs, scheme, large_bucket_threshold),
        component_id="IF(keeper.no_id, NULL, keeper.key_id)",
    )
    return project(
        assignments,
        "doc_id",
        "n_shingles",
        "component_id",
        kept="doc_id <=> component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicates`` component: the one with the smallest ``doc_id``.

    A single anti join removes the dropped and repeated row keys, and only rows with repeated keys are aggregated.
    """
    assignments = project(
        _assign_canonical_docs(docs, scheme, large_bucket_threshold),
        "own.key_id",
        "own.key_hash",
        kept="own = keeper",
    )
    duplicate_keys = save(
        summarise(assignments, [*ROW_KEY_COLUMNS, "kept"], copies="count(*)").filter(
            "NOT kept OR copies > 1"
        )
    )
    keyed_docs = _select_with_row_key(docs, doc="struct(*)")
    repeated_canonical_keys = duplicate_keys.filter("kept")
    deduplicated = null_safe_join(
        keyed_docs, broadcast_if_small(duplicate_keys), ROW_KEY_COLUMNS, "left_anti"
    )
    if not repeated_canonical_keys.isEmpty():
        repeated_docs = null_safe_join(
            keyed_docs,
            broadcast_if_small(repeated_canonical_keys),
            ROW_KEY_COLUMNS,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(
            summarise(repeated_docs, ROW_KEY_COLUMNS, doc="first(doc)")
        )
    return deduplicated.select("doc.*")
