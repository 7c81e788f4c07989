"""Remove passages that occur more than once in a corpus, byte by byte.

A passage counts if at least ``min_bytes`` bytes of it also start elsewhere.  Of
all short byte strings in such a passage, the one with the lowest hash is the same
wherever the passage occurs, so places that share such an anchor are brought
together; everything else is left aside.

Among the places that meet, repeats are read off a Burrows-Wheeler transform.
Rows of the sorted suffixes that differ early are told apart first: a boundary
between rows that share n bytes gives, extended backwards by one byte, boundaries
between rows that share n + 1.  The expansion goes breadth-first through all
lengths and stops at ``min_bytes``; rows without a boundary by then share a
passage of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.shingles import mixed
from panelcraft.llm.tables import join_small, stored

MIN_BYTES = 400
# Bytes of an anchor; a power of two.
ANCHOR = 32
# Bytes of text in which anchors are sought at once, and that one transform holds.
BATCH_BYTES = 1 << 21
BLOCK_BYTES = 1 << 21

_random = np.random.default_rng(5)
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_STEP = _random.integers(1, 2**64, 8, dtype=np.uint64) | np.uint64(1)


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    count, done = len(values) - width + 1, 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:count], values[width - done : width - done + count])


def find_anchors(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place and hash of the anchors of all ``min_bytes``-byte strings."""
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    none = np.empty(0, np.int64)
    if len(data) < min_bytes:
        return none, none, none
    hashes, width = _BYTE[data], 1
    while width < ANCHOR:
        hashes = hashes[:-width] * _STEP[width.bit_length()] + hashes[width:]
        width *= 2
    hashes = mixed(hashes) | np.uint64(1)
    window = min_bytes - ANCHOR + 1
    lowest = _sliding(np.minimum, hashes, window)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    lowest[owner[: len(lowest)] != owner[min_bytes - 1 :]] = 0
    edge = np.zeros(window - 1, np.uint64)
    highest = _sliding(np.maximum, np.concatenate([edge, lowest, edge]), window)
    at = np.flatnonzero(highest == hashes)
    return owner[at], at - (ends - np.diff(ends, prepend=0))[owner[at]], hashes[at].view(np.int64)


def _in_portions(texts: list[bytes]) -> Iterator[slice]:
    """Slices of at most BATCH_BYTES, or of one longer text."""
    begin = size = 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text) > BATCH_BYTES:
            yield slice(begin, i)
            begin, size = i, 0
        size += len(text)
    if texts:
        yield slice(begin, len(texts))


def sorted_suffixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` symbols (below 512) at least.

    Also tells which rows differ from the row before within the first 7 symbols.
    """
    count, known = len(symbols), 7
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(known, np.int64)])
    keys = np.zeros(count, np.int64)
    for i in range(known):
        keys = (keys << 9) | padded[i : i + count]
    first = None
    while True:
        rows = np.argsort(keys)
        in_order = keys[rows]
        differs = np.concatenate([[True], in_order[1:] != in_order[:-1]])
        first = differs if first is None else first
        if known >= depth or differs.all():
            return rows, first
        rank = np.empty(count, np.int64)
        rank[rows] = np.cumsum(differs)
        later = np.zeros(count, np.int64)
        later[: max(count - known, 0)] = rank[known:]
        keys = (rank << 32) | later
        known *= 2


def repeated_starts(places: list[bytes], min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``min_bytes`` bytes start elsewhere too.

    Positions count from the start of all places, with one byte between them.
    The second array numbers the distinct strings, in the order of the first.
    """
    text = np.frombuffer(b"\0".join([*places, b""]), dtype=np.uint8).astype(np.uint16) + 1
    text[np.cumsum([len(p) + 1 for p in places]) - 1] = 0
    rows, bound = sorted_suffixes(text, min_bytes)
    bound = bound.copy()
    before = text[rows - 1]
    by_symbol = np.argsort(before, kind="stable")
    extended = np.empty(len(rows), np.int64)
    extended[by_symbol] = np.arange(len(rows))
    previous = np.full(len(rows), -1)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]

    new = np.flatnonzero(bound)
    for _ in range(7, min_bytes):
        if not len(new):
            break
        bounds = np.append(np.flatnonzero(bound), len(rows))
        sizes = bounds[np.searchsorted(bounds, new, side="right")] - new
        begin = np.repeat(new, sizes)
        inside = begin + np.arange(len(begin)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # The first row of each symbol after a boundary starts a new interval.
        reached = extended[inside[previous[inside] < begin]]
        new = np.unique(reached[~bound[reached]])
        bound[new] = True

    number = np.cumsum(bound)
    shared = ~bound | np.append(~bound[1:], False)
    return rows[shared], number[shared]


def covered(places: list[tuple[object, int, bytes]], min_bytes: int) -> list[tuple[object, int, int]]:
    """Document, start and end of every repeated stretch in the given places.

    The same bytes of the same document may be given more than once; they do not
    count as a repeat of themselves.
    """
    lengths = np.array([len(p[2]) + 1 for p in places])
    offsets = np.cumsum(lengths) - lengths
    starts, strings = repeated_starts([p[2] for p in places], min_bytes)
    if not len(starts):
        return []
    place = np.searchsorted(offsets, starts, side="right") - 1
    docs = {doc: i for i, doc in enumerate(dict.fromkeys(p[0] for p in places))}
    origin = np.array([(docs[p[0]] << 40) + p[1] for p in places])[place] + starts - offsets[place]
    groups = np.flatnonzero(np.diff(strings, prepend=-1))
    apart = np.minimum.reduceat(origin, groups) != np.maximum.reduceat(origin, groups)
    # Strings that run past the end of their place are none.
    fits = starts + min_bytes < (offsets + lengths)[place]
    real = fits & np.repeat(apart, np.diff(np.append(groups, len(starts))))
    change = np.zeros(int(lengths.sum()) + min_bytes + 1, np.int64)
    np.add.at(change, starts[real], 1)
    np.add.at(change, starts[real] + min_bytes, -1)
    edges = np.flatnonzero(np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0))
    out = []
    for begin, end in zip(edges[0::2].tolist(), edges[1::2].tolist()):
        i = int(np.searchsorted(offsets, begin, side="right")) - 1
        doc, start, _ = places[i]
        out.append((doc, start + begin - int(offsets[i]), start + end - int(offsets[i])))
    return out


def repeated_stretches(texts: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id, start, end`` of repeated stretches; they may overlap.

    ``texts``: ``doc_id`` and ``data`` (bytes), no two of them equal.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data, ids = [bytes(t) for t in batch["data"]], batch["doc_id"].to_numpy()
            for part in _in_portions(data):
                owner, _, key = find_anchors(data[part], min_bytes)
                found = pd.DataFrame({"doc_id": ids[part][owner], "anchor": key})
                yield found.groupby(["doc_id", "anchor"]).size().reset_index(name="n")

    seen = stored(texts.mapInPandas(anchors, f"doc_id {kind}, anchor long, n long"), "anchors")
    shared = stored(
        seen.groupBy("anchor").agg(F.sum("n").alias("n"), F.min("doc_id").alias("hub")).where("n > 1").drop("n"),
        "shared-anchors",
    )
    # Places with a common anchor meet at the smallest document that has it.
    meets = (
        join_small(seen.drop("n"), shared, "anchor")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("anchor", "hub"))).alias("meets"))
    )

    def cut_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, data, pairs in zip(batch["doc_id"], batch["data"], batch["meets"]):
                data, hubs = bytes(data), {p["anchor"]: p["hub"] for p in pairs}
                last: dict = {}
                _, places, keys = find_anchors([data], min_bytes)
                for place, key in zip(places.tolist(), keys.tolist()):
                    if key in hubs:
                        begin, end = max(0, place + ANCHOR - min_bytes), min(len(data), place + min_bytes)
                        open_place = last.get(hubs[key])
                        if open_place and begin <= open_place[1]:
                            open_place[1] = end
                        else:
                            last[hubs[key]] = open_place = [begin, end, hubs[key]]
                            rows.append(open_place)
                        open_place[3:] = [doc, data]
            cut = [(hub, doc, begin, data[begin:end]) for begin, end, hub, doc, data in rows]
            yield pd.DataFrame(cut, columns=["hub", "doc_id", "start", "data"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, size, hub = [], 0, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.hub != hub and size > BLOCK_BYTES:
                    yield pd.DataFrame(covered(places, min_bytes), columns=["doc_id", "start", "end"])
                    places, size = [], 0
                hub = row.hub
                places.append((row.doc_id, row.start, bytes(row.data)))
                size += len(row.data)
        if places:
            yield pd.DataFrame(covered(places, min_bytes), columns=["doc_id", "start", "end"])

    places = join_small(texts, stored(meets, "meets"), "doc_id").mapInPandas(
        cut_places, f"hub {kind}, doc_id {kind}, start long, data binary"
    )
    return places.repartition("hub").sortWithinPartitions("hub").mapInPandas(
        compare, f"doc_id {kind}, start long, end long"
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Drop every byte covered by a string of ``min_bytes`` bytes that starts elsewhere too.

    ``docs``: ``doc_id`` (unique) and ``text``; further columns are ignored.  All
    strings are judged on the original texts, as UTF-8, within one document each.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` holds the
    remaining bytes, which may begin or end within a character.  A NULL text is
    empty.  An empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    long = texts.where(F.octet_length("data") >= min_bytes)
    # Equal texts repeat each other as a whole; one of them stands for all.
    digests = long.select("doc_id", F.sha2("data", 256).alias("digest"))
    equal = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(digests.join(equal, "digest").select("doc_id", (F.col("doc_id") == F.col("first")).alias("first")), "copies")
    distinct = join_small(long, copies.where("not first").select("doc_id"), "doc_id", "left_anti")
    whole = copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.lit(1 << 40).alias("end"))
    spans = stored(
        stored(repeated_stretches(distinct, min_bytes), "stretches")
        .union(whole)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")),
        "spans",
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, data, spans in zip(batch["doc_id"], batch["data"], batch["spans"]):
                data, kept, at, count = bytes(data), [], 0, 0
                for span in [] if spans is None else spans:
                    if span["start"] > at or not count:
                        kept.append(data[at : span["start"]])
                        count += 1
                    at = max(at, min(span["end"], len(data)))
                kept = b"".join([*kept, data[at:]])
                rows.append((doc, len(data), len(data) - len(kept), count, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return join_small(texts, spans, "doc_id", "left").mapInPandas(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
