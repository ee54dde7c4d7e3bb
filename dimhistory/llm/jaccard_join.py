"""Exact similarity join of texts on word shingles: all groups with a Jaccard similarity of 0.8.

Two sets that similar differ in few elements. The join cuts the universe of shingles into
more segments than that, by hash, so the two sets must agree on some whole segments; sets
that share no segment are never compared.

* **Size bands.** The allowed difference depends on the sizes, so every band of sizes has a
  cut of its own. A set is also indexed for the band below where a partner may lie.
* **Signatures.** A set is indexed by a hash of its part in each segment. For small sets,
  segments would hold next to nothing; there, half as many segments are used and each is
  indexed whole and with any one element left out. The mode is chosen by the number of
  signatures it costs.
* **Frequent signatures.** Passages that many texts share make segments that many sets share.
  Since a true partner agrees on more segments than one, each set leaves out as many of its
  most frequent segments as it can without losing a partner.
* **Verification.** The candidates of a signature are gathered around one member, their hub,
  in groups of bounded size. The overlaps inside a group are counted at once, and only the
  links that hold its similar sets together are returned, not all similar pairs.
* **Differences from the hub.** Where a hub has more partners than fit one group, those still
  apart are written as their differences from the hub, a few edits for a near copy. Two such
  sets can only be similar if enough of their edits agree, so they must share one of their
  rarest edits. Only pairs that do are compared, and by their differences alone. Many thousand
  variants of one text, each edited too much to be similar to the others, therefore do not
  make pairs with each other.

Equal sets are one node from the start, so copies cost nothing. Nodes are 64-bit keys of
whole sets: among a billion different sets, a mix-up has a chance of about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.llm.components import components
from dimhistory.llm.shingles import mix, set_key, shingles
from dimhistory.llm.workers import ensure_checkpoint_dir, list_array
from dimhistory.sources.tables import read_table

#: Similarity in hundredths.
SIMILAR = 80
#: Ratio of a band's largest to its smallest set.
BAND_RATIO = 1.5
#: Most signatures that leaving out single elements may cost a set.
DELETION_SIGNATURES = 40
#: Shingles for each bucket of signatures that one task sorts in memory.
BUCKET_SHINGLES = 1 << 20
#: Partners that a set is compared with in one task.
GROUP = 256
#: Elements whose owners are multiplied at a time when overlaps are counted.
OVERLAP_ROWS = 4096
#: Sets that are sent to every executor by key to pick out their texts; more are joined by a shuffle.
BROADCAST_NODES = 1_000_000


@cache
def bands() -> list[int]:
    """The smallest set size of each band. Sets below four elements only have equal partners."""
    starts = [4]
    while starts[-1] < 1 << 40:
        starts.append(int(starts[-1] * BAND_RATIO) + 1)
    return starts


def _part_hashes(values: np.ndarray, segment: np.ndarray, count: int) -> np.ndarray:
    """For each segment the sum of its values modulo 2**64, taken in halves that floats hold exactly."""
    low = np.bincount(segment, values & np.uint64(0xFFFFFFFF), count)
    high = np.bincount(segment, values >> np.uint64(32), count)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def signatures(elements: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """A set's signatures in each band where it may have partners: band, spare, hashes.

    ``spare`` is how many signatures may be left out without losing a partner. Where a set
    fills too few segments to be sure of one, it is also indexed by its single elements,
    under the band's negative number; a pair is only missed by the segments if both are so.
    """
    size, starts = len(elements), bands()
    own = int(np.searchsorted(starts, size, "right")) - 1
    for band in (own - 1, own):
        largest = starts[band + 1] - 1
        if band < 0 or size > largest * 100 / SIMILAR:
            continue
        # Similar sets of x and y elements differ in (x + y) / 9 at most, and the larger has 5 / 4 of the smaller.
        most_apart = largest // 4
        apart = size // 4 if band == own else (largest + size) // 9
        spread = mix(elements ^ np.uint64(band * 2 + 1))
        few = starts[band + 1] + most_apart <= DELETION_SIGNATURES
        count = most_apart // 2 + 1 if few else int(most_apart * 1.15) + 3
        segment = (spread % np.uint64(count)).astype(np.int64)
        sizes, whole = np.bincount(segment, minlength=count), _part_hashes(spread, segment, count)
        number = np.flatnonzero(sizes)
        hashes = whole[number]
        if few:
            others = sizes[segment] > 1
            hashes = np.concatenate((hashes, (whole[segment] - spread)[others]))
            number = np.concatenate((number, segment[others]))
            spare, certain = 0, (sizes > 1).sum() > apart // 2
        else:
            spare = len(number) - apart - 1
            certain = spare >= 0
        yield band + 1, max(spare, 0), mix(hashes ^ mix(number.astype(np.uint64) + np.uint64(band << 32)))
        if not certain:
            yield -band - 1, 0, elements


def _node_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, spares = [], [], []
        for text in batch.column(1):
            elements = shingles(text.as_py() or "")
            sizes.append(len(elements))
            nodes.append(set_key(elements) if len(elements) else None)
            spares.append([{"band": band, "spare": spare} for band, spare, _ in signatures(elements)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             pa.array(spares, pa.list_(pa.struct([("band", pa.int32()), ("spare", pa.int32())])))],
            ["doc_id", "n_shingles", "node", "spares"])


def _signature_rows(buckets: int):
    """Signatures of all sets, packed by band and bucket so that few rows are shuffled."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, bands_of, hashes_of, nodes_of = set(), [], [], []
            for text in batch.column(0):
                elements = shingles(text.as_py() or "")
                node = set_key(elements) if len(elements) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                for band, _, hashes in signatures(elements):
                    bands_of.append(np.full(len(hashes), band, np.int32))
                    hashes_of.append(hashes)
                    nodes_of.append(np.full(len(hashes), node, np.int64))
            if not hashes_of:
                continue
            band, hashes, node = map(np.concatenate, (bands_of, hashes_of, nodes_of))
            bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            key = band.astype(np.int64) * buckets + bucket
            order = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(np.diff(key[order], prepend=key[order[0]] - 1))
            low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(band[order[cuts]]), pa.array(bucket[order[cuts]]),
                 list_array(np.split(low, cuts[1:]), pa.int32()), list_array(np.split(node[order], cuts[1:]), pa.int64())],
                ["band", "bucket", "hashes", "nodes"])

    return pack


def _shared(key: tuple, table: pa.Table) -> pa.Table:
    """Signatures of one bucket that several nodes have, with the number of those nodes."""
    hashes = pa.chunked_array([c.flatten() for c in table.column("hashes").chunks]).to_numpy()
    nodes = pa.chunked_array([c.flatten() for c in table.column("nodes").chunks]).to_numpy()
    order = np.lexsort((nodes, hashes))
    hashes, nodes = hashes[order], nodes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (nodes[1:] != nodes[:-1])
    hashes, nodes = hashes[new], nodes[new]
    _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    often = counts[place]
    kept = often > 1
    band, bucket = (k.as_py() for k in key)
    signature = (np.int64(bucket) << 32) | (hashes[kept].astype(np.int64) & 0xFFFFFFFF)
    return pa.table({"band": pa.array(np.full(kept.sum(), band, np.int32)), "signature": signature,
                     "node": nodes[kept], "often": often[kept].astype(np.int64)})


def linked_with(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that it reaches over similar sets, by its place in the list."""
    sizes = np.array([len(one) for one in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    again = values[1:] == values[:-1]
    common = np.concatenate((again, [False])) | np.concatenate(([False], again))
    element = np.cumsum(np.concatenate(([True], ~again)) & common)[common] - 1
    owners, overlap = owners[common], np.zeros((len(sets), len(sets)))
    for first in range(0, element[-1] + 1 if len(element) else 0, OVERLAP_ROWS):
        start, end = np.searchsorted(element, (first, first + OVERLAP_ROWS))
        held = np.zeros((element[end - 1] - first + 1, len(sets)), np.float32)
        held[element[start:end] - first, owners[start:end]] = 1
        overlap += held.T @ held
    similar = (100 + SIMILAR) * overlap >= SIMILAR * (sizes[:, None] + sizes)
    np.fill_diagonal(similar, True)
    reached = np.arange(len(sets))
    while True:
        further = np.where(similar, reached, len(sets)).min(1)
        if (further == reached).all():
            return reached
        reached = further


def _compare(pairs: DataFrame, docs: DataFrame, classes: DataFrame, across: bool) -> DataFrame:
    """Links between the nodes that ``pairs`` (``a``, ``b``) puts around the same node ``a``.

    Every text goes straight from the scan to the groups it is compared in: those of a node
    ``a`` with about ``GROUP`` of its partners, so a node with many partners has many groups.
    Links have no ``edits``. With ``across``, the sets of nodes with several groups also come as their
    sizes and the elements that only one of ``a`` and ``b`` has, to be compared across groups.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    grouped = pairs.join(sizes, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts"))
    members = grouped.select("a", "part", "parts", F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = members.join(classes.select("node", "doc_id"), "node").checkpoint()
    if needed.count() <= BROADCAST_NODES:
        needed = F.broadcast(needed)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None, None
        for batch in batches:
            kept, sets = [], []
            for row, (node, text) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4))):
                if last[0] != node:
                    last = node, shingles(text.as_py() or "")
                if len(last[1]) and set_key(last[1]) == node:  # another text may have the same id
                    kept.append(row)
                    sets.append(last[1].view(np.int64))
            rows = batch.take(pa.array(kept, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns[:4], list_array(sets, pa.int64())],
                                             ["a", "part", "parts", "node", "elements"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        hub, several = key[0].as_py(), key[2].as_py() > 1
        sets = dict(zip(table.column("node").to_pylist(), (row.values.to_numpy() for row in table.column("elements"))))
        nodes, own = np.array(list(sets)), sets[hub]
        first = linked_with(list(sets.values()))
        linked = np.flatnonzero(first != np.arange(len(nodes)))
        others = [node for node in sets if node != hub] if across and several else []
        no_link = [None] * len(linked)
        edits = list_array([np.setxor1d(own, sets[node], assume_unique=True) for node in others], pa.int64())
        return pa.table({
            "a": pa.array([*nodes[first[linked]].tolist(), *[hub] * len(others)], pa.int64()),
            "b": pa.array([*nodes[linked].tolist(), *others], pa.int64()),
            "size_a": pa.array([*no_link, *[len(own)] * len(others)], pa.int64()),
            "size": pa.array([*no_link, *(len(sets[node]) for node in others)], pa.int64()),
            "edits": pa.chunked_array([pa.nulls(len(linked), edits.type), edits])})

    sets = docs.join(needed, "doc_id").select("a", "part", "parts", "node", "text").mapInArrow(
        read, "a long, part long, parts long, node long, elements array<long>")
    return sets.groupBy("a", "part", "parts").applyInArrow(
        compare, "a long, b long, size_a long, size long, edits array<long>")


def _is_similar(apart: str, sizes: str) -> str:
    """SQL condition that two sets are similar, from the size of their difference and the sum of their sizes."""
    return f"{100 + SIMILAR} * ({apart}) <= {100 - SIMILAR} * ({sizes})"


def _similar_variants(differences: DataFrame, groups: DataFrame) -> DataFrame:
    """Similar pairs ``a``, ``b`` among the sets that ``differences`` compares with the same hub.

    Let similar sets x and y have edits X and Y. Then X and Y differ in (|x| + |y|) / 9 elements
    at most, which is a quarter of |x| at most; so one of the first |x| / 4 + 1 edits of x, in
    any order common to all, is among the first edits of y. Pairs that are both similar to the hub
    are linked over it. Of any other pair, one has more than (|x| + |hub|) / 9 edits; the
    other then shares about half of its own, and half of them are enough to look at.
    Rare edits come first; those that only one set has find no partner.
    """
    sets = differences.join(groups.withColumnRenamed("node", "b"), "b", "left").select(
        "a", "b", "size", F.coalesce("root", "b").alias("root"), F.size("edits").cast("long").alias("n_edits"), "edits",
        F.expr(_is_similar("size(edits)", "size + size_a")).alias("near"),
        F.expr(f"size * {100 - SIMILAR} div {SIMILAR} + 1").alias("first"),
        F.expr("size(edits) - CAST(floor((9 * size(edits) - size + size_a) / 18) AS BIGINT)").alias("half"))
    edits = sets.withColumn("edit", F.explode("edits")).drop("edits")
    shared = edits.groupBy("a", "edit").agg(F.count("*").alias("often"), F.bool_and("near").alias("all_near")).where("often > 1")
    own = Window.partitionBy("a", "b")
    ordered = edits.join(shared, ["a", "edit"]).withColumn(
        "at", F.row_number().over(own.orderBy("often", "edit")) + F.col("n_edits") - F.count("*").over(own))
    index = ordered.where("NOT all_near AND at <= first AND (at <= half OR NOT near)").select(
        "a", "edit", F.struct("b", "root", "size", "n_edits", "near", (F.col("at") <= F.col("half")).alias("early")).alias("set"))
    index = index.checkpoint()
    pairs = (
        index.where("NOT set.near").withColumnRenamed("set", "x").join(index.withColumnRenamed("set", "y"), ["a", "edit"])
        .where("(y.near OR (x.early AND y.early AND x.b < y.b)) AND x.root <> y.root")
        .where(_is_similar("abs(x.n_edits - y.n_edits)", "x.size + y.size"))
        .groupBy(F.least("x.b", "y.b").alias("x"), F.greatest("x.b", "y.b").alias("y")).agg(F.min("a").alias("a"))
    )
    for side in "xy":
        pairs = pairs.join(sets.select("a", F.col("b").alias(side), F.struct("size", "edits").alias(f"of_{side}")), ["a", side])
    apart = "size(of_x.edits) + size(of_y.edits) - 2 * size(array_intersect(of_x.edits, of_y.edits))"
    return pairs.where(_is_similar(apart, "of_x.size + of_y.size")).select(F.col("x").alias("a"), F.col("y").alias("b"))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's group of similar texts: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest id that can be reached over similar texts, the row's own
    included. Rows whose id is NULL or whose text is NULL or has no word are linked with
    nothing. Every row is kept; repeated rows and ids are judged by their texts. Other
    columns are not returned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = docs.mapInArrow(_node_rows, "doc_id long, n_shingles long, node long, "
                                       "spares array<struct<band: int, spare: int>>").checkpoint()
    classes = rows.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("spares").alias("spares")).checkpoint()

    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    packed = docs.where("doc_id IS NOT NULL").select("text").mapInArrow(
        _signature_rows(int(total // BUCKET_SHINGLES) + 1), "band int, bucket int, hashes array<int>, nodes array<long>")
    shared = packed.groupBy("band", "bucket").applyInArrow(_shared, "band int, signature long, node long, often long")
    own = Window.partitionBy("band", "node")
    most_frequent_first = own.orderBy(F.desc("often"), F.desc("signature"))
    candidates = (
        shared.withColumns({"at": F.row_number().over(most_frequent_first), "shares": F.count("*").over(own)})
        .join(classes.select("node", F.inline("spares")), ["band", "node"])
        .where("at > spare").select("band", "signature", "node", "shares").checkpoint()
    )

    # Each set is first put to one other. In a group of near copies, that is the set which
    # shares the most signatures, most likely the one that the others were copied from.
    together = Window.partitionBy("band", "signature")
    hub = F.max(F.struct("shares", "node")).over(together)
    stars = (
        candidates.select(hub["node"].alias("a"), F.col("node").alias("b")).where("a <> b")
        .groupBy("a", "b").count().groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).checkpoint()
    )
    links = _compare(stars, docs, classes, across=False).select("a", "b").checkpoint()
    groups = components(links)

    # Then the sets that share a signature but are not yet linked, around the hub of that signature.
    apart = (
        candidates.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        .withColumns({"least": F.min("root").over(together), "most": F.max("root").over(together),
                      "hub": hub["node"], "members": F.count("*").over(together)})
        .where("least < most AND hub <> node")
        .groupBy(F.col("hub").alias("a"), F.col("node").alias("b")).agg(F.max("members").alias("members"))
    )
    compared = stars.select("a", "b").union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rest = apart.where("members > 2").union(
        apart.where("members = 2").join(compared, ["a", "b"], "left_anti")).select("a", "b").checkpoint()
    if not rest.isEmpty():
        found = _compare(rest, docs, classes, across=True).checkpoint()
        links = links.union(found.where("edits IS NULL").select("a", "b"))
        differences = found.where("edits IS NOT NULL")
        if not differences.isEmpty():
            links = links.union(_similar_variants(differences, groups))
        groups = components(links)

    ids = classes.select("node", "doc_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = ids.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_node = ids.join(smallest, "root").select("node", "component_id")
    return rows.join(of_node, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest ``doc_id``, with all columns.

    Documents that are linked with nothing stay, also those without an id or a text. Exact
    repeats of a row become one. Where different texts share an id, all of them stay if one does.
    """
    of_id = similar_groups(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_or(F.col("component_id") == F.col("doc_id")).alias("stays"), F.count("*").alias("rows")).checkpoint()
    special = of_id.where("NOT stays OR rows > 1").select("doc_id")
    repeated = of_id.where("stays AND rows > 1").select("doc_id")
    return docs.join(special, "doc_id", "left_anti").unionByName(docs.join(repeated, "doc_id", "left_semi").distinct())


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
