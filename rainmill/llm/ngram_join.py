"""Near-duplicate groups by exact Jaccard similarity of word n-gram sets.

1. A count-min sketch of all n-grams tells which occur in one document only.  A
   document with too many of those cannot be similar to any other and is done.
2. The rest is routed: n-grams are dealt into parts, and two similar documents have
   at least one equal part among their few rarest.  Documents that share such parts,
   directly or in a chain, form a cluster; links never leave it.  Parts that many
   documents have would chain unlike ones, into clusters that outgrow the corpus.
3. Within a cluster, n-grams are hashed to groups and the counts per group are points
   in an R-tree.  The overlap of two sets is at most the sum of the smaller counts,
   and no more than that with a node's largest counts, so whole branches are ruled
   out.  What survives is verified on the sets themselves.  Pairs that earlier links
   connect already are skipped, so a group of copies costs no pairs of its own.
   Large clusters are split into blocks that meet pairwise, a bounded number of
   documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rainmill.llm.components import components, stored_once
from rainmill.llm.hashing import mixed, window_hashes, word_hashes, word_spans
from rainmill.llm.rows import stored
from rainmill.llm.sketch import cells_for, merge_sketches, partial_sketch
from rainmill.session import fresh_dir, remove_dir

WORDS = 4
PERCENT = 85
#: Documents of a cluster that one task holds from either side.
BLOCK_DOCS = 2048
GROUPS, LEAF = 32, 16
#: Texts whose sets a task holds at a time.
SLICE = 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(text: bytes, size: int = WORDS) -> np.ndarray:
    """The distinct n-grams of a text as sorted hashes; a text of fewer words, but
    not none, is one n-gram."""
    data = _LOWER[np.frombuffer(text, np.uint8)]
    words = word_hashes(data, *word_spans(data))
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))


def _bands(percent: int) -> np.ndarray:
    """Set sizes at which a band begins; similar sets are in one band or in two
    neighbours."""
    starts = [1]
    while starts[-1] < 1 << 31:
        starts.append(-(-starts[-1] * 100 // percent) + 1)
    return np.array(starts)


def parts(grams: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """A set's parts as (band, spare, keys): similar sets share a key of one band, even
    if each leaves out its ``spare`` commonest ones there.

    With a union of u, similar sets differ in (1 - percent/100) u n-grams at most.
    These spoil no more than as many parts, so of the parts in any order that all sets
    agree on, the first so many plus one must contain a common one.  A set's parts depend
    on a band of sizes; a set joins its own band and the one below.
    """
    bands = _bands(percent)
    own = int(np.searchsorted(bands, len(grams), "right")) - 1
    for band in {own, max(own - 1, 0)}:
        count = max(64, int(bands[band]) // 3)
        part = (mixed(grams + np.uint64(1)) % np.uint64(count)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        begins = np.flatnonzero(np.diff(part[order], prepend=-1))
        # The sum of mixed members stands for the part.
        sums = np.add.reduceat(mixed(grams[order] ^ np.uint64(band + 1)), begins)
        differ = int((bands[band + 1] - 1) * (100 - percent) // percent)
        yield band, len(sums) - differ - 1, mixed(sums)


class CountTree:
    """An R-tree over group counts, packed in order of size.  Each level holds the
    largest counts and the size range of ``LEAF`` entries of the level below."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.levels = [(counts, sizes, sizes)]
        while len(self.levels[-1][0]) > LEAF:
            high, least, most = self.levels[-1]
            at = np.arange(0, len(high), LEAF)
            self.levels.append((np.maximum.reduceat(high, at), np.minimum.reduceat(least, at),
                                np.maximum.reduceat(most, at)))

    def candidates(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Entries whose bound on the overlap allows the similarity."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, least, most = self.levels[depth]
            bound = np.minimum(high[nodes], counts).sum(axis=1)
            # overlap / (a + b - overlap) >= percent / 100, with b as small as it can be
            fits = ((100 + percent) * bound >= percent * (size + least[nodes])) & (
                100 * most[nodes] >= percent * size) & (percent * least[nodes] <= 100 * size)
            nodes = nodes[fits]
            if depth:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return nodes


def spanning_links(left: list[np.ndarray], right: list[np.ndarray] | None,
                   percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links (i, j) that connect all similar sets: within ``left``, or between ``left``
    and ``right`` (numbered on from ``left``).  Pairs already connected are left out."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group = (mixed(np.concatenate(sets)) % np.uint64(GROUPS)).astype(np.int64)
    counts = np.zeros((len(sets), GROUPS), np.int32)
    np.add.at(counts, (np.repeat(np.arange(len(sets)), sizes), group), 1)

    first = len(left) if right else 0
    entries = first + np.argsort(sizes[first:], kind="stable")
    tree = CountTree(counts[entries], sizes[entries])
    label, links = np.arange(len(sets)), []
    held = np.zeros(flat.max() + 1, np.int32)
    for i in range(len(left)):
        near = entries[tree.candidates(counts[i], sizes[i], percent)]
        near = near[label[near] != label[i]]
        if not len(near):
            continue
        held[flat[starts[i]:starts[i + 1]]] = 1
        lengths = sizes[near]
        begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        places = np.arange(lengths.sum()) + np.repeat(starts[near] - begins, lengths)
        shared = np.add.reduceat(held[flat[places]], begins)
        held[flat[starts[i]:starts[i + 1]]] = 0
        for j in near[(100 + percent) * shared >= percent * (sizes[i] + lengths)]:
            if label[j] != label[i]:
                links.append((i, int(j)))
                label[label == label[j]] = label[i]
    return links


def _shared_parts(sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect, directly or in a chain, all sets with a common part
    among their rarest."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, len(b), SLICE)):
            dealt = [(name, *part) for name, grams in zip(batch.column(0).to_numpy(), batch.column(1))
                     for part in parts(np.frombuffer(grams.as_py(), np.uint64), percent)]
            names, bands, spare, keys = zip(*dealt)
            lengths = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array(names, np.int64), lengths)),
                pa.array(np.repeat(np.array(bands, np.int32), lengths)),
                pa.array(np.repeat(np.array(spare, np.int32), lengths)),
                pa.array(np.concatenate(keys).view(np.int64))], ["name", "band", "spare", "key"])

    same = Window.partitionBy("key")
    commonest = Window.partitionBy("name", "band").orderBy(F.desc("n"), "key")
    rare = (sets.mapInArrow(deal, "name long, band int, spare int, key long")
            .withColumn("n", F.count("*").over(same)).where("n > 1")
            .withColumn("place", F.row_number().over(commonest)).where("place > spare"))
    return rare.select(F.col("name").alias("u"), F.min("name").over(same).alias("v"))


def _link_blocks(percent: int):
    def link(table: pa.Table) -> pa.Table:
        names = table["name"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["grams"].cast(pa.binary())]
        side = table["side"].to_numpy()
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        order = np.concatenate([a, b])
        found = spanning_links([sets[i] for i in a], [sets[i] for i in b] or None, percent) \
            if len(a) else []
        return pa.table({"u": pa.array([names[order[i]] for i, _ in found], pa.int64()),
                         "v": pa.array([names[order[j]] for _, j in found], pa.int64())})
    return link


def _cluster_links(sets: DataFrame, clusters: DataFrame, percent: int, block: int) -> DataFrame:
    """Links within clusters.  A cluster of more than ``block`` sets is dealt into
    blocks by hash, and each pair of blocks meets in a group of its own."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = (sets.join(clusters, sets["name"] == clusters["node"]).join(sizes, "component")
              .withColumn("own", F.pmod(F.xxhash64("name"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    meeting = placed.select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("side"), "name", "grams")
    return meeting.groupBy("component", "i", "j").applyInArrow(_link_blocks(percent), "u long, v long")


def group_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                          block: int = BLOCK_DOCS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents whose n-gram sets are similar, directly or in a chain.

    Texts are lower-cased (A-Z) and split at ASCII white space.  Two documents link
    when 100 |A and B| >= ``percent`` |A or B|.  Returns ``id_col``, n_shingles (size
    of the set) and component_id (the smallest id in the group, the own one
    included).  Null texts and texts without words have no n-grams and link with
    nothing; documents with equal sets are one class and need no pairs.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    # A document is judged by most of its n-grams, so a sketch of a single row will do.
    cells = cells_for(chars // 5, per_key=2)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_sketch((shingles(t.as_py() or b"", words) for b in batches
                               for t in b.column(0).cast(pa.binary())), cells, depth=1)

    shared = spark.sparkContext.broadcast(merge_sketches(
        texts.select("text").mapInArrow(sketch, "row int, block int, cells binary"), cells, depth=1))

    # Sets of documents that may have a partner are kept, the others only counted.
    kind = docs.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value.repeated
        # A set takes more room than its text, so only a few are held at a time.
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, len(b), SLICE)):
            counts, names, sets = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                grams = shingles(text.as_py() or b"", words)
                n = len(grams)
                counts.append(n)
                alone = not n or 100 * int(repeated(grams).sum()) < percent * n
                names.append(None if alone else int(mixed(mixed(grams).sum(keepdims=True))
                                                    .view(np.int64)[0]))
                sets.append(None if alone else grams.tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.int64()),
                pa.array(sets, pa.binary())], ["id", "n", "name", "grams"])

    # Copies of a set are stored until one of each is picked, which makes room for the rest.
    path = fresh_dir(spark, "shingle-sets")
    found = texts.mapInArrow(measure, f"id {kind}, n long, name long, grams binary")
    found.write.parquet(path)
    every = spark.read.schema(found.schema).parquet(path)
    sets = stored_once(every.where("name is not null").groupBy("name").agg(
        F.first("grams").alias("grams")), "distinct-sets")
    measured = stored_once(every.drop("grams"), "set-sizes")
    remove_dir(spark, path)

    clusters = components(_shared_parts(sets, percent))
    links = _cluster_links(sets, clusters, percent, block)
    groups = components(links)

    # Documents that cannot have a partner have no name and take no part in the joins,
    # which would gather them all under the missing name.
    classes = measured.where("name is not null").join(
        groups, F.col("name") == groups["node"], "left").withColumn(
        "group", F.coalesce("component", "name"))
    least = classes.groupBy("group").agg(F.min("id").alias("least"))
    grouped = classes.join(least, "group").select("id", "n", F.coalesce("least", "id").alias("least"))
    alone = measured.where("name is null").select("id", "n", F.col("id").alias("least"))
    return grouped.union(alone).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("least").alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates: of each group exactly one row stays,
    one with the smallest id (rows without an id come last), with its columns unchanged.
    Ids may repeat or be missing; texts without words are in no group and all stay."""
    # Rows are stored with a key of their own, which a second reading cannot change.
    keyed = stored_once(docs.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"),
        F.monotonically_increasing_id().alias("row"))), "keyed-documents")
    first = group_near_duplicates(keyed, words, percent, id_col="_key").where(
        "_key = component_id").select(F.col("_key.row").alias("_first"))
    return keyed.join(first, keyed["_key.row"] == first["_first"], "left_semi").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return group_near_duplicates(stored(spark, base_dir, "documents"))
