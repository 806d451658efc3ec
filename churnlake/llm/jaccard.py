"""Exact Jaccard similarity join on word n-grams, computed as a blocked sparse matrix product.

The incidence matrix has one row per document and one column per shingle, so multiplying it by its
transpose gives every pairwise intersection size. Only the parts of the product that can contain a
link (a pair that meets the similarity threshold) are computed:

- Identical texts share one row, as do linked texts that differ only in shingles unique to them.
- Rows with too few shingles that occur in other texts cannot link and are pruned.
- The remaining rows are partitioned into *bands* of bounded size, mostly colocating similar rows.
- Two bands are multiplied only if they pass a size filter and a prefix filter: linked rows must
  overlap in their rarest shingles (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).

Each pair of bands, or *tile*, is a bounded unit of work, so a very large group of near duplicates
is distributed across the cluster. A tile returns link counts and a spanning forest, never the
individual pairs. Counting the links in such a group requires one tile per pair of its bands.
Deduplication needs only the connected components, so it first links adjacent bands and then skips
the tiles whose rows are already connected.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from churnlake.llm.arrays import (
    RaggedArray,
    changes,
    mix64,
    concat_ranges,
    slice_by_budget,
    sorted_distinct,
    rolling_hashes,
)
from churnlake.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, text_bytes
from churnlake.llm.lookups import totals
from churnlake.llm.messages import Entries
from churnlake.llm.texts import (
    NON_WHITESPACE_CLASSES,
    MAX_DOC_ID,
    id_order,
    select_doc_columns,
    lower_ascii,
    split_words,
)
from churnlake.operators.components import connected_components
from churnlake.operators.joins import lookup_join
from churnlake.session import materialize

BAND_ROWS = 1024

# Bands hold proportionally fewer rows when the rows have more shingles than this.
SHINGLES_PER_ROW = 512

# Columns that contribute to more than this fraction of a tile's cells use dense multiplication.
DENSE_COLUMN_THRESHOLD = 1 / 256
CELLS_AT_ONCE = 1 << 21

# Identifies a distinct text by its minimum id, plus a hash to disambiguate texts with the same id.
NODE_SCHEMA = "struct<id: long, tag: long>"
MATRIX_ROWS_SCHEMA = (
    f"digest binary, node {NODE_SCHEMA}, n_copies long, n_shingles long, "
    "band long, shared binary, rarest array<long>"
)
EDGES_SCHEMA = f"node {NODE_SCHEMA}, neighbour {NODE_SCHEMA}, n_links long"


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = BAND_ROWS,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all the words of a shorter text; shingles are compared by 64-bit hash.

    Returns one row per row of ``docs``. ``n_shingles`` is the size of its shingle set, ``n_links``
    is the number of other rows it links to, and ``component_id`` is the minimum id in its connected
    component. Null texts and texts without words have no links. Duplicate rows link to each other,
    but having the same id does not by itself create a link.

    If ``count_links`` is false, ``n_links`` is omitted and a very large group of near duplicates
    needs a few tiles per band instead of one per pair of bands. The components are the same.
    """
    share = _as_fraction(threshold)
    doc_digests, rows = _build_incidence_matrix(
        docs, share, shingle_words, band_rows, block_bytes
    )
    edges = (
        _find_all_edges(rows, share)
        if count_links
        else _find_spanning_edges(rows, share, band_rows)
    )
    min_id = col("component.id")
    result = lookup_join(
        doc_digests, _assign_components(rows, edges), ["digest"]
    ).select(
        "doc_id",
        coalesce("n_shingles", lit(0)).alias("n_shingles"),
        when(min_id != MAX_DOC_ID, min_id)
        .otherwise(col("doc_id"))
        .alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = BAND_ROWS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id per ``near_duplicates`` component.

    If several rows in a component have that id, only one is kept. Texts without words are all kept.
    """
    share = _as_fraction(threshold)
    doc_digests, matrix = _build_incidence_matrix(
        docs, share, shingle_words, band_rows, block_bytes
    )
    components = _assign_components(
        matrix, _find_spanning_edges(matrix, share, band_rows)
    )
    rows = select_doc_columns(docs, struct("*").alias("row")).select(
        "row", _text_digest()
    )
    linked = components.where(col("n_links") > 0).select("digest", "component")
    rows = lookup_join(rows, linked, ["digest"], stored_keys=doc_digests)
    rows = rows.withColumn("doc_id", col("row.doc_id"))
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    representatives = (
        rows.where(id_order() == col("component.id"))
        .groupBy("component")
        .agg(min_hash_row)
    )
    return (
        rows.where(col("component").isNull())
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def count_overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each ``left`` row with each ``right`` row. Rows are sets."""
    shingles, columns = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left = left.with_values(columns[: len(left.values)])
    right = right.with_values(columns[len(left.values) :])
    left_freq, right_freq = (
        np.bincount(m.values, minlength=len(shingles)) for m in (left, right)
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    is_dense = left_freq * right_freq > DENSE_COLUMN_THRESHOLD * counts.size

    dense_columns = np.flatnonzero(is_dense)
    batch_size = max(1, CELLS_AT_ONCE // max(counts.shape))
    for offset in range(0, len(dense_columns), batch_size):
        batch_columns = dense_columns[offset : offset + batch_size]
        a, b = (
            _to_dense_columns(m, batch_columns, len(shingles)) for m in (left, right)
        )
        counts += (a @ b.T).astype(np.int64)

    # For sparse columns, add one for every pair of left and right entries in the same column.
    left = left.where(~is_dense[left.values] & (right_freq[left.values] > 0))
    left_rows = left.row_numbers()
    n_matches = right_freq[left.values]
    inverted_index = RaggedArray.of_lengths(
        right.row_numbers()[np.argsort(right.values)], right_freq
    )
    for batch in slice_by_budget(n_matches, CELLS_AT_ONCE):
        cells = np.repeat(left_rows[batch] * len(right), n_matches[batch])
        cells += inverted_index.take(left.values[batch]).values
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts


def _text_digest() -> Column:
    return coalesce(unhex(sha2("text", 256)), lit(b"")).alias("digest")


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_incidence_matrix(
    docs: DataFrame, share: Fraction, width: int, band_rows: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``digest`` and a matrix row for each distinct text with words.

    The matrix rows follow ``MATRIX_ROWS_SCHEMA``.
    """
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    docs = select_doc_columns(docs).select("*", _text_digest())
    doc_digests = materialize(
        docs.select("doc_id", "digest", text_bytes().alias("n_bytes"))
    )
    (total_bytes,) = (
        doc_digests.select("digest", "n_bytes").distinct().agg(F.sum("n_bytes")).first()
    )
    blocks = BlockedCorpus(
        _deduplicate_texts(docs, doc_digests), block_bytes, total_bytes=total_bytes
    )

    def count_shingles(block: Block) -> Entries:
        keys, shingle_sets = _build_shingle_sets(block.texts, width)
        return {"route": keys, "key": keys, "count": np.bincount(shingle_sets.values)}

    # Truncated keys can collide, but that only overcounts, equally in all blocks, so no link is lost.
    counts = blocks.ask(totals(np.uint32, "count"), count_shingles)
    build_rows = partial(
        _build_matrix_rows, share=share, width=width, band_rows=band_rows
    )
    return doc_digests, _merge_equivalent_rows(
        blocks.apply(build_rows, MATRIX_ROWS_SCHEMA, given=[counts]), share
    )


def _merge_equivalent_rows(rows: DataFrame, share: Fraction) -> DataFrame:
    """Merge linked rows with the same size and the same shared shingles into one node.

    Such rows, e.g. texts generated from one template, have the same overlap with every other row.
    Only the first row of each group keeps its band.
    """
    overlap = length("shared").cast("long") / 8
    union = 2 * col("n_shingles") - overlap
    meets_threshold = overlap * share.denominator >= union * share.numerator
    merge_key = when(meets_threshold, unhex(sha2("shared", 256))).otherwise(
        col("digest")
    )
    rows = materialize(rows.withColumn("kind", merge_key))
    join_keys = ["kind", "n_shingles"]
    equivalent_groups = (
        rows.where(meets_threshold)
        .groupBy(*join_keys)
        .agg(
            F.min("node").alias("first"),
            F.sum("n_copies").alias("total"),
            count("*").alias("n"),
        )
    )
    canonical_node = coalesce("first", "node")
    return lookup_join(rows, equivalent_groups.where("n > 1"), join_keys).withColumns(
        {
            "band": when(col("node") == canonical_node, col("band")),
            "node": canonical_node,
            "n_copies": coalesce("total", "n_copies"),
        }
    )


def _assign_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each row's connected component and link count, including links to its duplicates."""
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(edges.select("node", "neighbour"))
    return lookup_join(rows, degrees.join(components, "node"), ["node"]).select(
        "digest",
        "n_shingles",
        coalesce("component", "node").alias("component"),
        (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
    )


def _deduplicate_texts(docs: DataFrame, doc_digests: DataFrame) -> DataFrame:
    """Keep the rows with the minimum id for each text, adding its row count as ``n_copies``."""
    digest_stats = doc_digests.groupBy("digest").agg(
        F.min(id_order()).alias("first_id"), count("*").alias("n_copies")
    )
    return (
        lookup_join(
            docs,
            digest_stats.where(col("n_copies") > 1),
            ["digest"],
            stored_keys=doc_digests,
        )
        .where(coalesce(col("first_id") == id_order(), lit(True)))
        .select(
            "doc_id", "text", "digest", coalesce("n_copies", lit(1)).alias("n_copies")
        )
    )


def _build_shingle_sets(
    texts: RaggedArray, width: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted distinct shingle hashes and each text's set as sorted indices into them."""
    words = split_words(lower_ascii(texts), NON_WHITESPACE_CLASSES).hashes()
    has_words = words.lengths > 0
    words = words.padded(0, np.maximum(width - words.lengths, 0), 0)
    counts = (words.lengths - width + 1) * has_words
    hashes = rolling_hashes(words.values, width)[concat_ranges(words.starts, counts)]
    keys, codes = np.unique(hashes, return_inverse=True)
    entries = sorted_distinct(np.repeat(np.arange(len(texts)) << 32, counts) + codes)
    offsets = np.searchsorted(entries, np.arange(len(texts) + 1) << 32)
    return keys, RaggedArray(entries & 0xFFFFFFFF, offsets)


def _build_matrix_rows(
    block: Block, answers: Entries, share: Fraction, width: int, band_rows: int
) -> pa.Table:
    """Build one row per distinct text with words. ``band`` is null for rows that cannot link."""
    keys, shingle_sets = _build_shingle_sets(block.texts, width)
    frequency = answers["count"]
    sizes = shingle_sets.lengths
    shared = shingle_sets.where(frequency[shingle_sets.values] > 1)
    # The number of a row's shared shingles that another row can lack and still link to it.
    max_missing = shared.lengths + (-sizes * share.numerator // share.denominator)
    can_link = (max_missing >= 0) & (sizes > 0)
    shared = shared.where(np.repeat(can_link, shared.lengths))
    rarest_first = np.lexsort((frequency[shared.values], shared.row_numbers()))
    shared = shared.with_values(shared.values[rarest_first])
    prefixes = shared.where(
        concat_ranges(0, shared.lengths) <= np.repeat(max_missing, shared.lengths)
    )

    text_hashes = RaggedArray.from_arrow(block.columns["digest"]).hashes()
    bands = np.zeros(len(shingle_sets), np.uint64)
    candidates = shared.take(np.flatnonzero(can_link))
    bands[can_link] = _assign_bands(
        candidates, sizes[can_link], text_hashes[can_link], keys, frequency, band_rows
    )
    columns = {
        "digest": block.columns["digest"],
        "node": pa.StructArray.from_arrays(
            [block.id_order, text_hashes.view(np.int64)], ["id", "tag"]
        ),
        "n_copies": block.columns["n_copies"],
        "n_shingles": sizes,
        "band": pa.array(bands.view(np.int64), mask=~can_link),
        "shared": shared.with_values(keys[shared.values]).to_binary(),
        "rarest": prefixes.with_values(keys[prefixes.values].view(np.int64)).to_lists(),
    }
    # Duplicate rows are adjacent. Keep the first, whose n_copies already counts them all.
    return pa.table(columns).filter(changes(text_hashes) & (sizes > 0))


def _assign_bands(
    rows: RaggedArray,
    sizes: np.ndarray,
    text_hashes: np.ndarray,
    keys: np.ndarray,
    frequency: np.ndarray,
    band_rows: int,
) -> np.ndarray:
    """Assign a band to each row. The shingles in each row must be sorted rarest first.

    A row's blocking key is the minimum hash among its shingles of near-median frequency, which is
    the same for most near duplicates. That shingle's frequency bounds the number of rows with the
    same key, and so determines how many bands they must be salted across.
    """
    shingle_freq = frequency[rows.values]
    median_freq = np.repeat(shingle_freq[rows.starts + rows.lengths // 2], rows.lengths)
    near_median = rows.where(
        (2 * shingle_freq >= median_freq) & (shingle_freq <= 2 * median_freq)
    )
    blocking_shingles = np.minimum.reduceat(near_median.values, near_median.starts)
    weights = 2 ** np.ceil(np.log2(np.maximum(sizes / SHINGLES_PER_ROW, 1)))
    n_bands = np.ceil(frequency[blocking_shingles] * weights / band_rows).astype(
        np.uint64
    )
    return (
        mix64(keys[blocking_shingles] + weights.astype(np.uint64))
        + text_hashes % n_bands
    )


def _find_candidate_band_pairs(rows: DataFrame, share: Fraction) -> DataFrame:
    """Pair each ``band`` with every ``partner`` band in another ``group`` that it may link to."""
    postings = (
        rows.where(col("band").isNotNull())
        .select("group", "band", "n_shingles", explode("rarest").alias("shingle"))
        .groupBy("shingle", "group", "band")
        .agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    )
    groups = postings.select("shingle", "group").distinct()
    group_pairs = groups.join(groups.toDF("shingle", "other"), "shingle").where(
        "group != other"
    )
    other_postings = postings.toDF(
        "shingle", "other", "partner", "other_least", "other_most"
    )

    def passes_size_filter(max_size_col: str, min_size_col: str) -> Column:
        return (
            col(max_size_col) * share.denominator >= col(min_size_col) * share.numerator
        )

    return (
        group_pairs.join(postings, ["shingle", "group"])
        .join(other_postings, ["shingle", "other"])
        .where(
            passes_size_filter("most", "other_least")
            & passes_size_filter("other_most", "least")
        )
        .select("band", "partner")
    )


def _find_all_edges(rows: DataFrame, share: Fraction) -> DataFrame:
    band_pairs = _find_candidate_band_pairs(
        rows.withColumn("group", col("band")), share
    )
    return _multiply(rows, band_pairs.union(rows.select("band", "band")), share)


def _find_spanning_edges(rows: DataFrame, share: Fraction, band_rows: int) -> DataFrame:
    """Return a subset of the edges that has the same connected components as the full graph."""
    # Bands with the same blocking key are numbered consecutively.
    bands = rows.select("band").distinct()
    adjacent_band = explode(sequence(col("band") - 1, col("band") + 1)).alias("partner")
    adjacent_pairs = bands.select("band", adjacent_band).join(
        bands.toDF("partner"), "partner", "left_semi"
    )
    initial_edges = _multiply(rows, adjacent_pairs, share)

    components = connected_components(initial_edges.select("node", "neighbour"))
    large_components = (
        components.groupBy("component").count().where(col("count") > band_rows)
    )
    node_groups = lookup_join(components, large_components, ["component"], "inner")
    node_groups = node_groups.select("node", xxhash64("component").alias("group"))
    rows = rows.where(col("band").isNotNull()).join(node_groups, "node", "left")
    rows = rows.withColumns(
        {"band": xxhash64("band", "group"), "group": coalesce("group", "band")}
    )
    return initial_edges.union(
        _multiply(rows, _find_candidate_band_pairs(rows, share), share)
    )


def _multiply(rows: DataFrame, partners: DataFrame, share: Fraction) -> DataFrame:
    """Return ``n_links`` and a connected ``neighbour`` for each linked ``node`` in each tile.

    ``partners`` must list each tile as a (``band``, ``partner``) pair in both orders.
    """
    tiles = (
        rows.select("band", "node", "n_copies", "n_shingles", "shared")
        .join(partners.distinct(), "band")
        .withColumns(
            {"left": least("band", "partner"), "right": greatest("band", "partner")}
        )
        .groupBy("left", "right")
    )
    return materialize(
        tiles.applyInArrow(lambda tile: _compute_tile_edges(tile, share), EDGES_SCHEMA)
    )


def _compute_tile_edges(tile: pa.Table, share: Fraction) -> pa.Table:
    bands, sizes, n_copies = (
        tile[name].to_numpy() for name in ("band", "n_shingles", "n_copies")
    )
    left, right = (
        np.flatnonzero(bands == tile[side][0].as_py()) for side in ("left", "right")
    )
    shingle_sets = RaggedArray.from_arrow(tile["shared"], np.uint64)
    overlaps = count_overlaps(shingle_sets.take(left), shingle_sets.take(right))
    unions = sizes[left, np.newaxis] + sizes[right] - overlaps
    is_link = overlaps * share.denominator >= unions * share.numerator
    i, j = np.nonzero(np.triu(is_link, 1) if left[0] == right[0] else is_link)
    src = np.concatenate([left[i], right[j]])
    dst = np.concatenate([right[j], left[i]])

    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    n_links = np.bincount(src, n_copies[dst], len(tile)).astype(np.int64)
    linked = np.flatnonzero(n_links)
    nodes = tile["node"]
    columns = [nodes.take(linked), nodes.take(roots[linked]), n_links[linked]]
    return pa.table(columns, ["node", "neighbour", "n_links"])


def _to_dense_columns(
    matrix: RaggedArray, selected_columns: np.ndarray, n_columns: int
) -> np.ndarray:
    dense_index = np.full(n_columns, -1)
    dense_index[selected_columns] = np.arange(len(selected_columns))
    matrix = matrix.where(dense_index[matrix.values] >= 0)
    dense = np.zeros((len(matrix), len(selected_columns)), np.float32)
    dense[matrix.row_numbers(), dense_index[matrix.values]] = 1
    return dense
