"""Near-duplicate documents: tensored MinHash banding finds candidates, full shingle sets confirm them.

Two small collections of sub-keys are computed per document, each sub-key from
a few minhashes.  The table keys are all pairs of one sub-key from either
collection, so ``m * m`` tables cost the minhashes of ``2 * m`` bands.

1. Every document gets its shingle set's digest, sub-keys and a sketch of one
   byte per minhash.  Documents with equal sets become one class.
2. Classes that share a table key are compared by sketch; those that may be
   similar enough form clusters.
   A cluster's first document stands for it there.
3. Within each cluster the full shingle sets are compared, and the confirmed
   links are contracted to components.

Groups are compared in blocks of bounded size.  In a large group, members that
are similar enough to its central one are linked by that alone, and only the
others are compared with all members.  A piece reports only enough links to
connect what it found connected, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import constants, mix, shingle_sets
from tidemark.llm.storage import sized, stored
from tidemark.session import ship_package

BAND_ROWS = 3
MISS = 1e-5
BLOCK_NODES = 1024
BLOCK_SHINGLES = 1_000_000
SIGNATURE = "id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>, sketch binary"
LINKS = "a long, b long"


def bands_for(threshold: float, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    """Sub-keys per collection so that a pair at ``threshold`` misses all tables with at most chance ``miss``."""
    return math.ceil(math.log(miss / 2) / math.log(1 - threshold**rows))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether that is the row's
    own id).  Texts shorter than ``width`` words are one shingle.  Null or
    blank texts have no shingles, link with nothing and are kept.  A row
    with a null id takes the component of its text and is kept.  Repeated rows stay repeated.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ship_package(docs.sparkSession)
    signed = stored(texts.mapInArrow(_signer(percent / 100, width), SIGNATURE), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first"))
    firsts = stored(
        signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
        .where("n_shingles > 0").dropDuplicates(["id"]).drop("set_a", "set_b"),
        "classes",
    )
    clusters = stored(connected_components(_candidate_links(firsts, percent / 100)), "clusters")
    members = clusters.union(clusters.select("component", "component")).distinct().toDF("id", "grp")
    links = _confirmed_links(texts, stored(members), firsts.select("id", "left"), percent, width)
    roots = connected_components(links).toDF("first", "root")
    return (
        signed.select("id", "n_shingles", "set_a", "set_b")
        .join(classes, ["set_a", "set_b"], "left")
        .join(sized(stored(roots)), "first", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("root", "first", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("root", "first", "id"), F.lit(True)).alias("kept"),
        )
    )


def _signer(threshold: float, width: int) -> Callable:
    bands = bands_for(threshold)
    n = 2 * bands * BAND_ROWS

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips, factors = constants(n, seed=3), constants(n, seed=4)
        places = constants(BAND_ROWS, seed=5)
        for batch in batches:
            sizes, digests, keys, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column(1).to_pylist(), width):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append((None, None)), keys.append(None), sketches.append(None)
                    continue
                least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
                for at in range(0, len(shingles), 4096):
                    part = (shingles[at : at + 4096, None] ^ flips) * factors
                    np.minimum(least, part.min(axis=0), out=least)
                mixed = mix(least)
                digests.append(tuple(int(mix(shingles ^ s).sum(dtype=np.uint64).view(np.int64)) for s in flips[:2]))
                keys.append(mix((mixed.reshape(-1, BAND_ROWS) * places).sum(axis=1, dtype=np.uint64)).view(np.int64))
                sketches.append((mixed >> np.uint64(56)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array([a for a, _ in digests], pa.int64()),
                    pa.array([b for _, b in digests], pa.int64()),
                    pa.array([None if k is None else k[:bands] for k in keys], pa.list_(pa.int64())),
                    pa.array([None if k is None else k[bands:] for k in keys], pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "left", "right", "sketch"],
            )

    return sign


def _candidate_links(firsts: DataFrame, threshold: float) -> DataFrame:
    """Links between classes that share a table key and whose sketches allow ``threshold``."""
    left = firsts.select("id", F.posexplode("left").alias("i", "sub"))
    shared = left.groupBy("i", "sub").agg(F.count("*").alias("n")).where("n > 1")
    live = left.join(shared, ["i", "sub"], "left_semi").groupBy("id").agg(F.collect_list(F.struct("i", "sub")).alias("subs"))
    tables = stored(
        live.join(firsts.select("id", "right"), "id")
        .select("id", F.explode("subs").alias("a"), "right")
        .select("id", "a", F.posexplode("right").alias("j", "b"))
        .select(
            "id",
            F.xxhash64("a.i", "a.sub", "j", "b").alias("key"),
            (F.col("a.i") == F.col("j")).alias("early"),
            (F.greatest("a.i", "j") == 0).alias("first"),
        ),
        "tables",
    )
    # One table joins most of what belongs together.  Then one member stands for its whole cluster in a few more
    # tables, and last in all of them, with room for how far the members in a bucket are from it.
    sketches, exact = firsts.select("id", "sketch"), F.lit(0).alias("reach")
    links = stored(_sketch_links(tables.where("first").select("key", "id", F.col("id").alias("label"), exact), sketches, threshold), "first-links")
    early = _labelled(tables.where("early and not first"), _clusters(links)).groupBy("key", "label").agg(F.min("id").alias("id"), exact)
    links = stored(links.union(_sketch_links(early, sketches, threshold)), "early-links")
    clusters = _clusters(links)
    reach = stored(_distances(clusters, sketches), "distances")
    late = _labelled(tables.where("not first"), clusters).join(sized(reach), "id", "left")
    late = late.groupBy("key", "label").agg(F.coalesce(F.max("distance"), F.lit(0)).alias("reach"), F.first("label").alias("id"))
    return links.union(_sketch_links(late, sketches, threshold))


def _clusters(links: DataFrame) -> DataFrame:
    return stored(connected_components(links).toDF("id", "cluster"), "known-clusters")


def _distances(clusters: DataFrame, sketches: DataFrame) -> DataFrame:
    """In how many places each document's sketch differs from that of its cluster's first document."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in batch.columns[1:])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((one != other).sum(axis=1), pa.int32())], names=["id", "distance"])

    centres = sketches.select(F.col("id").alias("cluster"), F.col("sketch").alias("centre"))
    return clusters.join(sketches, "id").join(centres, "cluster").select("id", "sketch", "centre").mapInArrow(compare, "id long, distance int")


def _labelled(tables: DataFrame, clusters: DataFrame) -> DataFrame:
    """``id``, ``key`` and the document's cluster, or its own id."""
    return tables.join(sized(clusters), "id", "left").select("id", "key", F.coalesce("cluster", "id").alias("label"))


def _sketch_links(tables: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Links between labels that share a key and of which two members may reach ``threshold``.

    ``id`` names the sketch that stands for a label in a bucket, and ``reach``
    bounds how many places those of the label's members there differ from it.
    Differing places obey the triangle inequality, so no link is lost.
    """
    # Many keys have the very same members: one bucket with the largest reach of each is enough.
    who = F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who")
    full = tables.groupBy("key").agg(F.count("*").alias("n"), who, F.min("label").alias("low"), F.max("label").alias("high"))
    several = full.where("low < high").select("key", F.xxhash64("n", "who").alias("grp"))
    buckets = stored(tables.join(several, "key").groupBy("grp", "id", "label").agg(F.max("reach").alias("reach")), "buckets")
    n_hashes = 2 * bands_for(threshold) * BAND_ROWS
    least = math.floor(n_hashes * threshold - 5 * math.sqrt(n_hashes * threshold * (1 - threshold)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def alike(piece: pa.Table) -> np.ndarray:
            sketch = np.frombuffer(b"".join(piece.column("sketch").to_pylist()), np.uint8).reshape(piece.num_rows, -1)
            same = np.zeros((piece.num_rows, piece.num_rows), np.uint16)
            for column in sketch.T:
                same += column[:, None] == column
            reach = piece.column("reach").to_numpy()
            return same.astype(np.int32) + reach[:, None] + reach >= least

        return _spanning(batches, alike)

    return _in_blocks(buckets.join(sketches, "id"), F.lit(1)).mapInArrow(link, LINKS)


def _confirmed_links(texts: DataFrame, members: DataFrame, keys: DataFrame, percent: int, width: int) -> DataFrame:
    """Links between cluster members whose full shingle sets are similar enough."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(2).to_pylist(), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sets, pa.list_(pa.int64()))], names=["id", "grp", "shingles"]
            )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def alike(piece: pa.Table) -> np.ndarray:
            column = piece.column("shingles").combine_chunks()
            sizes = np.diff(column.offsets.to_numpy())
            common = _intersections(column.flatten().to_numpy(), sizes)
            return 100 * common >= percent * (sizes[:, None] + sizes - common)

        return _spanning(batches, alike)

    sets = texts.join(sized(members), "id").select("id", "grp", "text").mapInArrow(gather, "id long, grp long, shingles array<long>")
    kept = stored(sets.dropDuplicates(["id"]), "shingles")
    central = stored(_linked_to_centre(kept, keys, percent), "central")
    labelled = kept.join(sized(central), "id", "left").withColumn("label", F.coalesce("centre", "id"))
    links = _in_blocks(labelled, F.size("shingles"), F.col("centre").isNotNull()).mapInArrow(confirm, LINKS)
    return links.union(central.select("id", "centre"))


def _linked_to_centre(sets: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``centre`` for the members of large groups that are similar enough to their group's central one.

    That is the one whose sub-keys most members have.
    """
    large = sets.groupBy("grp").agg(_blocks(F.size("shingles")).alias("blocks")).where("blocks > 1").select("grp")
    held = stored(sets.join(sized(stored(large)), "grp", "left_semi"), "large-groups")
    subs = held.select("grp", "id").join(keys, "id").select("grp", "id", F.posexplode("left").alias("i", "sub"))
    common = subs.groupBy("grp", "i", "sub").agg(F.count("*").alias("n"))
    scores = subs.join(common, ["grp", "i", "sub"]).groupBy("grp", "id").agg(F.sum("n").alias("n"))
    chosen = scores.groupBy("grp").agg(F.max_by("id", F.struct("n", "id")).alias("centre"))
    centres = held.select(F.col("id").alias("centre"), F.col("shingles").alias("middle")).join(chosen, "centre")
    common = F.size(F.array_intersect("shingles", "middle"))
    similar = 100 * common >= percent * (F.size("shingles") + F.size("middle") - common)
    return held.join(centres, "grp").where(similar).select("id", "centre")


def _blocks(weight) -> F.Column:
    """How many blocks of about ``BLOCK_NODES`` members or ``BLOCK_SHINGLES`` weight the rows make."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum(weight) / BLOCK_SHINGLES)).cast("long")


def _in_blocks(members: DataFrame, weight, joined=None) -> DataFrame:
    """Deal each group's members out in pieces so that any two members meet in one, sorted by ``piece``.

    A piece holds two blocks.  Members that are ``joined`` already need not
    meet each other: they only go to pieces with blocks of the others.
    """
    joined = F.lit(False) if joined is None else joined
    members = members.withColumn("joined", joined)
    sizes = members.groupBy("grp", "joined").agg(_blocks(weight).alias("blocks"))
    sizes = sizes.groupBy("grp").agg(*[F.coalesce(F.max(F.when(F.col("joined") == j, F.col("blocks"))), F.lit(0)).alias(n) for j, n in ((True, "inner"), (False, "outer"))])
    # Blocks of joined members have the numbers -1, -2, ..., those of the others 0, 1, ...
    place = F.xxhash64("id")
    own = F.when(F.col("joined"), -1 - F.pmod(place, F.greatest("inner", F.lit(1)))).otherwise(F.pmod(place, F.greatest("outer", F.lit(1))))
    first = F.when(F.col("joined"), F.lit(0)).otherwise(-F.col("inner"))
    return (
        members.join(sizes, "grp")
        .where("outer > 0")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(first, F.col("outer") - 1)))
        .withColumn("piece", F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")))
        .drop("grp", "inner", "outer", "own", "other", "joined")
        .repartition("piece")
        .sortWithinPartitions("piece")
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each piece as one table, from batches sorted by piece."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        piece = table.column("piece").to_numpy()
        start = 0
        for cut in (np.flatnonzero(piece[1:] != piece[:-1]) + 1).tolist():
            yield table.slice(start, cut - start)
            start = cut
        held = table.slice(start)
    if held is not None and held.num_rows:
        yield held


def _spanning(batches: Iterator[pa.RecordBatch], alike: Callable[[pa.Table], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For each piece, links between labels that connect exactly what ``alike``'s matrix and equal labels connect."""
    a, b = [], []
    for piece in _pieces(batches):
        if piece.num_rows < 2:
            continue
        labels = piece.column("label").to_numpy()
        near = alike(piece) | (labels[:, None] == labels)
        waiting = np.ones(len(labels), bool)
        for root in range(len(labels)):
            if not waiting[root]:
                continue
            frontier, reached = np.array([root]), []
            waiting[root] = False
            while len(frontier):
                reached.append(labels[frontier])
                frontier = np.flatnonzero(near[frontier].any(axis=0) & waiting)
                waiting[frontier] = False
            others = np.setdiff1d(np.concatenate(reached), labels[root : root + 1])
            a.append(np.full(len(others), labels[root]))
            b.append(others)
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])


def _intersections(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of every two sets, by products of 0/1 matrices of bounded width."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, place, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    taken = shared[place]
    owner, place = owner[taken], column[place[taken]]
    common = np.zeros((n, n), np.float64)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total, step = int(shared.sum()), 4096
    for at in range(0, total, step):
        low, high = np.searchsorted(place, (at, at + step))
        held = np.zeros((n, min(step, total - at)), np.float32)
        held[owner[low:high], place[low:high] - at] = 1
        common += held @ held.T
    return common.astype(np.int64)
