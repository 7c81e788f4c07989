"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, a group ends; the tokens within a group are linked with each other.  How
many documents hold a linked pair of ids tells which token of the second
vocabulary stands for one of the first.

Equal texts are brought together by their full text and tokenized once.  Each then
counts as often as it occurs, and its figures go to all documents that hold it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.tables import join_small, stored

# Bytes of text that are tokenized and aligned at once.
PORTION_BYTES = 1 << 21
# How the byte vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A pair of ids is one number: the first id, then the second in its lower bits.
ID_BITS = 31


class Tokens:
    """A vocabulary's token bytes, and how ids are written before and at the end of a group."""

    def __init__(self, tokens: list[bytes], last: bytes):
        self.bytes = tokens
        self.lengths = np.array([len(t) for t in tokens])
        self.written = np.array([b"%d%s" % (i, end) for i in range(len(tokens)) for end in (b",", last)], dtype=object)


@lru_cache(maxsize=2)
def byte_tokenizer(path: str):
    """Encoder and tokens of a byte-pair vocabulary stored as ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return (lambda texts: [encoding.encode_ordinary(" " + t) for t in texts]), Tokens(tokens, b"|")


@lru_cache(maxsize=2)
def piece_tokenizer(path: str):
    """Encoder and tokens of a vocabulary of pieces; it puts a space before each text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = []
    for piece in model.id_to_piece(list(range(model.get_piece_size()))):
        code = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        tokens.append(bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode())
    return (lambda texts: model.encode(texts, num_threads=1)), Tokens(tokens, b";")


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter((i for part in ids for i in part), np.int64, sum(map(len, ids)))


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their ``times``."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def align(texts: list[str], first, second) -> list[tuple]:
    """Counts of tokens, groups and links, the groups' hash, and the linked pairs of each text.

    Texts that a tokenizer does not give back byte by byte have no tokens.
    """
    (encode_a, a), (encode_b, b) = first, second
    ids = [encode_a(texts), encode_b(texts)]
    whole = [b" " + t.encode() for t in texts]
    same = [
        bool(t) and all(b"".join(map(v.bytes.__getitem__, side[i])) == w for v, side in ((a, ids[0]), (b, ids[1])))
        for i, (t, w) in enumerate(zip(texts, whole))
    ]
    nothing = (0, 0, 0, 0, "", [], [])
    used = [i for i, ok in enumerate(same) if ok]
    if not used:
        return [nothing] * len(texts)
    ids_a, ids_b = ([side[i] for i in used] for side in ids)
    of_a, of_b = _flat(ids_a), _flat(ids_b)
    ends_a, ends_b = np.cumsum(a.lengths[of_a]), np.cumsum(b.lengths[of_b])
    ended = np.zeros((2, ends_a[-1] + 1), bool)
    ended[0, ends_a] = ended[1, ends_b] = True
    last_a, last_b = ended[1, ends_a], ended[0, ends_b]
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    text_ends = np.cumsum([len(whole[i]) for i in used])
    # Groups, tokens and links up to the end of each text.
    groups = group_a[np.searchsorted(ends_a, text_ends)] + 1
    begins = np.append(0, groups[:-1])
    links = np.add.reduceat(in_a * in_b, begins)

    # Ids as text, in the order group by group, first vocabulary before second.
    written = np.empty(len(of_a) + len(of_b), dtype=object)
    before_b, through_a = np.cumsum(in_b) - in_b, np.cumsum(in_a)
    written[np.arange(len(of_a)) + before_b[group_a]] = a.written[2 * of_a + last_a]
    written[np.arange(len(of_b)) + through_a[group_b]] = b.written[2 * of_b + last_b]

    # An id counts once in its group, with the number of times it is there.
    key_a, times_a = _counted((group_a << ID_BITS) | of_a, np.ones(len(of_a), np.int64))
    key_b, times_b = _counted((group_b << ID_BITS) | of_b, np.ones(len(of_b), np.int64))
    partners = np.bincount(key_b >> ID_BITS)
    starts = np.cumsum(partners) - partners
    at = key_a >> ID_BITS
    repeat = partners[at]
    left = np.repeat(np.arange(len(key_a)), repeat)
    right = np.arange(len(left)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + starts[at][left]
    mask = (1 << ID_BITS) - 1
    pairs = ((key_a[left] & mask) << ID_BITS) | (key_b[right] & mask)
    times = times_a[left] * times_b[right]
    pair_ends = np.searchsorted(at[left], groups)

    out, token, pair = [nothing] * len(texts), 0, 0
    for k, i in enumerate(used):
        n_a, n_b = len(ids_a[k]), len(ids_b[k])
        text = b"".join(written[token : token + n_a + n_b].tolist())[:-1]
        linked = _counted(pairs[pair : pair_ends[k]], times[pair : pair_ends[k]])
        out[i] = (n_a, n_b, int(groups[k] - begins[k]), int(links[k]), hashlib.sha256(text).hexdigest(), *linked)
        token, pair = token + n_a + n_b, pair_ends[k]
    return out


def aligned_texts(docs: DataFrame, byte_ranks: str, pieces: str) -> DataFrame:
    """Each distinct text's alignment, with the number of its ``copies``; ``digest`` names the text."""
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = byte_tokenizer(byte_ranks), piece_tokenizer(pieces)
        for batch in batches:
            sizes = batch["text"].str.len().cumsum() // PORTION_BYTES
            for _, part in batch.groupby(sizes.to_numpy()):
                found = pd.DataFrame(align(part["text"].tolist(), *tokenizers), columns=columns)
                found["digest"], found["copies"] = part["digest"].tolist(), part["copies"].tolist()
                yield found

    return texts.withColumn("digest", F.sha2("text", 256)).mapInPandas(
        tokenize,
        "digest string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
        " pairs array<long>, times array<long>",
    )


def pair_counts(texts: DataFrame) -> DataFrame:
    """``pair, n, best``: documents that hold a pair, and whether no pair of its first id has more."""
    counts = texts.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counts.withColumn("best", F.col("n") == most)


def align_tokenizers(docs: DataFrame, byte_ranks: str, pieces: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document.

    ``docs``: ``doc_id`` and ``text``; further columns are ignored.  ``byte_ranks`` and
    ``pieces`` are the files of a byte-pair vocabulary and of a piece model, which all
    executors must be able to read.  Texts are encoded with a space before them, and
    special tokens in them are plain text.

    Returns one row per row of ``docs``, also for repeated or NULL ids: ``doc_id``;
    ``n_a, n_b, n_groups, n_links``, the tokens of each vocabulary, the groups and the
    linked pairs of tokens; ``n_best``, the links whose pair of ids is in more documents
    than any other of its first id, ties included; ``count_sum``, the documents with
    the link's pair, summed over all links; ``groups_sha256``, a hash of all groups.
    A NULL or empty text, or one that a tokenizer changes, has zeros and an empty hash.
    An empty table gives an empty result.
    """
    texts = stored(aligned_texts(docs, byte_ranks, pieces), "aligned")
    counts = stored(pair_counts(texts), "pair-counts")
    links = texts.select("digest", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("digest", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    weights = (
        join_small(links, counts, "pair")
        .groupBy("digest")
        .agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum"),
        )
    )
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    figures = stored(
        texts.join(weights, "digest").select("digest", *names, "groups_sha256"),
        "alignment-figures",
    )
    placed = docs.select("doc_id", F.sha2("text", 256).alias("digest"))
    return join_small(placed, figures, "digest", "left").select(
        "doc_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in names],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
