"""Find all documents whose word n-gram sets are similar, exactly.

Two sets of Jaccard similarity t share one of the first few n-grams of each when
both are sorted in the same order.  So only those first n-grams (the prefix) are
exchanged.  The order puts n-grams of short words, and those that many documents
share, last, which keeps chance matches and common passages out of the prefixes.

Documents of similar size with a given n-gram in their prefix are sent to the
smallest such document, their hub.  Any two similar documents meet at a hub at least once.

Most documents meet by chance.  So short bit sketches go to the hubs first, which
prove for most documents that nothing there is similar to them, and only the texts
of the others follow.  At the hub the sets are stored in a trie and the trie is
walked once: documents that begin with the same n-grams share the overlaps counted
so far, and a branch ends when the n-grams that remain can no longer make any pair
similar.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.components import connected_components
from panelcraft.llm.shingles import WIDTH, shingle_sets
from panelcraft.llm.tables import join_small, stored

# Similarity from which documents count as near copies, in percent.
MIN_PERCENT = 80
# Texts shingled at once.
BATCH = 500
# N-grams that one task compares; the documents of larger hubs are dealt into
# blocks, and every two blocks are compared.
BLOCK_GRAMS = 4_000_000
# Bits of the fixed-size map of common n-grams, and how many may be marked.
COMMON_BITS = 22
MAX_COMMON = 200_000
# Neighbouring documents among which repeated n-grams are counted at once.
NEIGHBOURS = 2_500
# Numbers that one comparison of sketches holds in memory.
SKETCH_CELLS = 1 << 21


def common_place(grams: np.ndarray) -> np.ndarray:
    """Place of each n-gram in the map of common ones."""
    return (grams & np.uint64((1 << COMMON_BITS) - 1)).astype(np.int64)


def _signed(grams: np.ndarray) -> np.ndarray:
    return grams.view(np.int64)


def common_grams(docs: DataFrame, width: int) -> np.ndarray:
    """A fixed-size map that marks the most common n-grams.

    N-grams repeated among a few thousand neighbouring documents are summed over
    all of them; the most frequent are marked by some of their hash bits.  The
    map only sets the order of n-grams: any map gives the same similar pairs.
    """

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), NEIGHBOURS):
                texts = batch["text"].iloc[first : first + NEIGHBOURS].tolist()
                sets = [s for at in range(0, len(texts), BATCH) for s in shingle_sets(texts[at : at + BATCH], width)]
                grams, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts >= 3
                yield pd.DataFrame({"place": common_place(grams[often]), "n": counts[often]})

    places = stored(
        docs.select("text").mapInPandas(repeated, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")),
        "common",
    )
    levels = places.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    least, marked = 1 << 62, 0
    for level, count in levels:
        marked += count
        if marked > MAX_COMMON:
            break
        least = 1 << level
    out = np.zeros(1 << COMMON_BITS, dtype=bool)
    out[[r[0] for r in places.where(F.col("n") >= least).select("place").collect()]] = True
    return np.packbits(out)


def sketch(grams: np.ndarray) -> bytes:
    """For each of about as many bits as there are n-grams, whether an odd number falls on it."""
    bits = max(64, 1 << (len(grams) - 1).bit_length())
    falls = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(falls.astype(np.uint8) & 1).tobytes()


def may_be_linked(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Mark the sets that may be similar to another one, going by their sketches.

    Each n-gram that only one of two sets holds changes one bit, so the sets
    differ in at least as many n-grams as their sketches do in bits.  A longer
    sketch is folded to the length of the shorter one.
    """
    lengths = np.array([len(s) for s in sketches])
    marked = np.zeros(len(sizes), dtype=bool)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        both = np.concatenate([own, np.flatnonzero(lengths > length)])
        if len(both) < 2:
            continue
        bits = np.stack(
            [np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, length // 8)) for i in both]
        )
        step = max(1, SKETCH_CELLS // bits.size)
        for at in range(0, len(own), step):
            part = own[at : at + step]
            apart = np.bitwise_count(bits[at : at + len(part), None] ^ bits).sum(axis=2, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[part][:, None] + sizes[both])
            near[np.arange(len(part)), np.arange(at, at + len(part))] = False
            marked[part] |= near.any(axis=1)
            marked[both] |= near.any(axis=0)
    return marked


def prefixes(docs: DataFrame, common: np.ndarray, percent: int, width: int) -> DataFrame:
    """Per document the size, digest and sketch of its n-gram set, and the set's prefix.

    The prefix comes in two parts, ``rare`` and ``often``, the latter with the
    n-grams marked as common.
    """
    marks = docs.sparkSession.sparkContext.broadcast(common)

    def first_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_common = np.unpackbits(marks.value).astype(bool)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at : at + BATCH]
                sets = shingle_sets(part["text"].tolist(), width)
                rare, often = [], []
                for grams in sets:
                    late = is_common[common_place(grams)]
                    kept = len(grams) - (-(-percent * len(grams) // 100)) + 1 if len(grams) else 0
                    rare.append(_signed(grams[~late][:kept]))
                    often.append(_signed(grams[late][: kept - len(rare[-1])]))
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                        "sketch": [sketch(s) if len(s) else b"" for s in sets],
                        "rare": rare,
                        "often": often,
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(
        first_grams,
        f"doc_id {kind}, n_shingles long, digest binary, sketch binary, rare array<long>, often array<long>",
    )


def visited_hubs(docs: DataFrame) -> DataFrame:
    """The hubs at which each document meets others: ``hub, doc_id, size_class``.

    ``docs``: ``doc_id, size_class, rare, often``.  Only documents of similar size
    can be near copies.  Each takes part in its own class of sizes and the next,
    so any two that can be are in one together.

    Rare n-grams are shuffled once and the hub is read off their order.  An n-gram
    marked as common may be held by a large part of all documents; its hub is
    a minimum, combined before the shuffle and joined back.
    """
    classes = F.explode(F.array("size_class", F.col("size_class") + 1)).alias("class")

    same = Window.partitionBy("gram").orderBy("doc_id")
    rare = (
        docs.select("doc_id", "size_class", F.explode("rare").alias("gram"))
        .select("*", F.lag("doc_id").over(same).alias("before"), F.lead("doc_id").over(same).alias("after"))
        .where("before is not null or after is not null")
        .select("gram", "doc_id", "size_class", classes)
        .withColumn("hub", F.first("doc_id").over(Window.partitionBy("gram", "class").orderBy("doc_id")))
    )
    often = docs.select("doc_id", "size_class", F.explode("often").alias("gram")).select(
        "gram", "doc_id", "size_class", classes
    )
    lowest = often.groupBy("gram", "class").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
    often = join_small(often, stored(lowest.where("hub != last").drop("last"), "common-hubs"), ["gram", "class"])

    columns = ["hub", "doc_id", "size_class"]
    visits = stored(rare.select(columns).union(often.select(columns)).where("hub != doc_id").distinct(), "visits")
    # A hub is of the class of its visitors, or one beside it.
    hosts = visits.groupBy("hub").agg(F.max("size_class").alias("size_class"))
    return visits.union(hosts.select("hub", F.col("hub").alias("doc_id"), "size_class"))


def possible_links(members: DataFrame, percent: int) -> DataFrame:
    """Keep the members of each group that may be similar to another one in it.

    ``members``: ``group, doc_id, n_shingles, sketch``, with whole groups in one
    partition and in order.  Returns ``group`` and ``doc_id``.
    """

    def filtered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            groups = rows["group"].to_numpy()
            begins = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
            # The last group may go on in the next batch.
            rest = rows.iloc[begins[-1] :]
            if len(begins) > 1:
                yield marked(rows, begins)
        if rest is not None:
            yield marked(rest, np.array([0, len(rest)]))

    def marked(rows: pd.DataFrame, begins: np.ndarray) -> pd.DataFrame:
        sizes, sketches = rows["n_shingles"].to_numpy(), rows["sketch"].tolist()
        keep = [may_be_linked(sizes[a:b], sketches[a:b], percent) for a, b in zip(begins[:-1], begins[1:])]
        return rows[["group", "doc_id"]].iloc[: begins[-1]][np.concatenate(keep)]

    kind = members.schema["doc_id"].dataType.simpleString()
    return members.mapInPandas(filtered, f"group string, doc_id {kind}")


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the lowest position among the sets it is connected to.

    Two sets are linked if ``100 * intersection >= percent * union``.  Sets are
    written with the n-grams that most of them share first and then sorted, which
    is the order in which a trie of them is walked.  ``shared`` holds the overlaps
    of the current path with every set; a copy is kept at each branching point.
    """
    size = np.array([len(s) for s in sets])
    grams, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    paths = [np.sort(p) for p in np.split(rank[ids], np.cumsum(size)[:-1])]
    held = np.repeat(np.arange(len(sets)), size)[np.argsort(rank[ids], kind="stable")]
    begins = np.concatenate([[0], np.cumsum(np.sort(counts)[::-1])])

    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    parent = np.arange(len(sets))
    kept: list[tuple[int, np.ndarray]] = [(0, np.zeros(len(sets), np.int64))]
    for turn, i in enumerate(order):
        path = paths[i]
        branch = 0
        if turn + 1 < len(order):
            other = paths[order[turn + 1]]
            n = min(len(path), len(other))
            differ = np.flatnonzero(path[:n] != other[:n])
            branch = int(differ[0]) if len(differ) else n
        depth, shared = kept[-1]
        stops = sorted({branch, (depth + len(path)) // 2, len(path)})
        for stop in stops:
            if stop <= depth:
                continue
            begin, end = begins[path[depth]], begins[path[stop - 1] + 1]
            if end - begin == (begins[path[depth:stop] + 1] - begins[path[depth:stop]]).sum():
                hit = held[begin:end]
            else:
                hit = np.concatenate([held[begins[g] : begins[g + 1]] for g in path[depth:stop]])
            shared = shared + np.bincount(hit, minlength=len(sets))
            depth = stop
            if stop == branch:
                kept.append((stop, shared))
            rest = len(path) - depth
            possible = (100 + percent) * (shared + rest) >= percent * (size[i] + size)
            if depth >= branch and possible.sum() == 1:
                break
        else:
            links = np.flatnonzero((100 + percent) * shared >= percent * (size[i] + size))
            roots = np.unique(parent[links])
            if len(roots) > 1:
                parent[np.isin(parent, roots)] = roots[0]
        while kept[-1][0] > branch:
            kept.pop()
    return parent


def links_at_hubs(members: DataFrame, percent: int, width: int) -> DataFrame:
    """Compare the documents of each group and link each to one it is connected with.

    ``members``: ``group``, ``doc_id`` and ``text``, with whole groups in one
    partition and in order.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, ids, sets = None, [], []

        def links() -> pd.DataFrame:
            doc = np.array(ids)
            lowest = linked_sets(sets, percent) if len(sets) > 1 else np.arange(len(sets))
            tied = np.flatnonzero(lowest != np.arange(len(sets)))
            return pd.DataFrame({"a": doc[tied], "b": doc[lowest[tied]]})

        for batch in batches:
            found = []
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at : at + BATCH]
                for g, doc, grams in zip(part["group"], part["doc_id"], shingle_sets(part["text"].tolist(), width)):
                    if g != group:
                        if ids:
                            found.append(links())
                        group, ids, sets = g, [], []
                    ids.append(doc)
                    sets.append(grams)
            if found:
                yield pd.concat(found)
        if ids:
            yield links()

    kind = members.schema["doc_id"].dataType.simpleString()
    return members.mapInPandas(compare, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, percent: int = MIN_PERCENT, width: int = WIDTH) -> DataFrame:
    """Group documents by similarity of their word n-gram sets.

    ``docs``: ``doc_id`` and ``text``; further columns are ignored.  Returns
    ``doc_id, n_shingles, component_id``: the size of the set and the smallest
    id that can be reached over pairs with ``100 * intersection >= percent *
    union``.  A NULL or empty text, or one of white space alone, has no n-grams
    and is only linked with itself.  Rows that repeat an id repeat its result.
    An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = stored(prefixes(texts, common_grams(texts, width), percent, width), "ngram-sets")
    # Documents with equal sets stand behind the smallest of them.
    classes = stored(
        sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "classes"
    )
    copies = (
        sets.select("doc_id", "digest").join(classes, "digest").where("doc_id != first").select("doc_id", "digest")
    )
    firsts = join_small(
        sets.where("n_shingles > 0 and doc_id is not null"),
        stored(copies.distinct(), "copies"),
        ["doc_id", "digest"],
        "left_anti",
    )
    growth = 100 / percent
    size_class = F.floor(F.log("n_shingles") / F.lit(math.log(growth)) + 1e-9).cast("int")
    visits = visited_hubs(firsts.select("doc_id", size_class.alias("size_class"), "rare", "often"))

    load = F.sum(F.pow(F.lit(growth), F.col("size_class") + 1))
    large = stored(
        visits.groupBy("hub")
        .agg(F.ceil(load * 2 / BLOCK_GRAMS).cast("int").alias("blocks"))
        .where("blocks > 2"),
        "large-hubs",
    )
    placed = join_small(visits, large, "hub", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = placed.select("doc_id", "hub", own.alias("own"), each.alias("other")).select(
        "doc_id", F.concat_ws("-", "hub", F.least("own", "other"), F.greatest("own", "other")).alias("group")
    )
    sketched = rows.join(firsts.select("doc_id", "n_shingles", "sketch"), "doc_id")
    near = possible_links(
        sketched.select("group", "doc_id", "n_shingles", "sketch").repartition("group").sortWithinPartitions("group"),
        percent,
    )
    members = join_small(texts, stored(near.distinct(), "members"), "doc_id")
    members = members.repartition("group").sortWithinPartitions("group")
    tied = connected_components(links_at_hubs(members.select("group", "doc_id", "text"), percent, width))

    found = (
        sets.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")))
    )
    return found.join(tied.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
