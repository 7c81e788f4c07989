"""Pack tokenized documents into training sequences of fixed length.

Longer documents are cut into full-length pieces and a rest.  Pieces are dealt
evenly into blocks, and each block is packed by best-fit decreasing: the longest
piece goes first, each into the open sequence with the least room that still
fits it.  A segment tree over the possible amounts of room finds that sequence
in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.tables import stored

# Pieces packed by one task.  A block leaves about one sequence unfilled.
BLOCK_PIECES = 50_000
# Texts tokenized at once.
BATCH = 500
# Word beginnings whose tokens a worker remembers.
CACHED_WORDS = 400_000
# Ends of words that never share a token with the letters or digits before them.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(0x100 + i) for i in range(256))
    return [chr(b) if b in plain else next(others) for b in range(256)]


class WordTokenizer(dict):
    """Token ids of whole texts, for a vocabulary whose tokens never span white space.

    Maps each word to its number; a new word is tokenized once and remembered.
    Trailing punctuation is a token sequence of its own, so it is split off first.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = "".join(_byte_letters())
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.starts, self.lengths = array("I"), array("q"), array("q")
        self.keep("", array("I"))

    def keep(self, word: str, ids: array) -> int:
        self[word] = number = len(self.starts)
        self.starts.append(len(self.ids))
        self.lengths.append(len(ids))
        self.ids.extend(ids)
        return number

    def ids_of(self, word: str) -> array:
        number = self[word]
        return self.ids[self.starts[number] : self.starts[number] + self.lengths[number]]

    def tokenized(self, word: str) -> array:
        if word.isalpha():
            plain = word
            if not (word.islower() and is_normalized("NFC", word)):
                plain = self.tokenizer.normalizer.normalize_str(word)
            if plain.isalpha():
                letters = plain if plain.isascii() else plain.encode().decode("latin-1").translate(self.letters)
                return array("I", [token.id for token in self.tokenizer.model.tokenize(letters)])
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        if "<|" in word:
            return self.keep(word, self.tokenized(word))
        if word.isascii() and word != (lower := word.lower()):
            self[word] = number = self[lower]
            return number
        stem = word.rstrip(_MARKS)
        # A mark after any other character may belong to the same token.
        last = stem[-1:] if stem.isascii() else self.tokenizer.normalizer.normalize_str(stem)[-1:]
        if stem != word and last.isalnum():
            return self.keep(word, self.ids_of(stem) + self.ids_of(word[len(stem) :]))
        return self.keep(word, self.tokenized(word))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self) > CACHED_WORDS:
            self.forget()
        numbers = []
        for text in texts:
            words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            numbers.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        # Views of the arrays, which can't grow until these go at the end of the call.
        ids = np.frombuffer(self.ids, np.uint32) if self.ids else np.empty(0, np.uint32)
        starts, lengths = np.frombuffer(self.starts, np.int64), np.frombuffer(self.lengths, np.int64)
        out = []
        for words in numbers:
            each = lengths[words]
            ends = np.cumsum(each)
            at = np.repeat(starts[words] - ends + each, each) + np.arange(ends[-1])
            out.append(ids[at])
        return out


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, which keeps its words from one task to the next."""
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, followed by ``end_id``, into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32, ids``; the checksum covers the
    piece's ids as little-endian 32-bit numbers.  ``ids`` is NULL unless ``with_ids``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at : at + BATCH]
                rows = []
                for doc, ids in zip(part["doc_id"], tokenizer.encode(part["text"].tolist())):
                    ids = np.append(ids, end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        held = ids[start : start + capacity]
                        rows.append((doc, piece, start, len(held), zlib.crc32(held.tobytes()), held.astype("<i4") if with_ids else None))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>"
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; ``lengths`` must not increase.

    ``open_at`` is a segment tree: leaf r counts the open sequences with room r,
    an inner node those below it.
    """
    leaves = 1 << capacity.bit_length()
    open_at = [0] * (2 * leaves)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        node = leaves + length
        while node > 1 and not open_at[node]:
            # The next subtree to the right; the root means that there is none.
            while node & 1:
                node >>= 1
            node += node > 0
        if node > 1:
            while node < leaves:
                node = 2 * node if open_at[2 * node] else 2 * node + 1
            room = node - leaves
            chosen = with_room[room].pop()
            while node:
                open_at[node] -= 1
                node >>= 1
        else:
            room, chosen = capacity, opened
            opened += 1
        sequence[i], offset[i] = chosen, capacity - room
        if room > length:
            with_room[room - length].append(chosen)
            node = leaves + room - length
            while node:
                open_at[node] += 1
                node >>= 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Place every document into sequences of at most ``capacity`` tokens.

    ``docs``: ``doc_id`` and ``text``; further columns are ignored.  Returns one
    row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset`` and, if asked for, the piece's ``ids``.  Pieces of one sequence follow each
    other without gaps.  A NULL or
    empty text is a piece that holds only the end id.  Repeated rows are packed
    each for itself.  An empty table gives an empty result.
    """
    tokenized = tokenized_pieces(docs, tokenizer_path, capacity, end_id, with_ids)
    tokenized = tokenized.withColumn("__piece", F.monotonically_increasing_id()) if with_ids else tokenized.drop("ids")
    whole = stored(tokenized, "pieces")
    # Only lengths are brought together to be placed.
    pieces = whole.drop("ids")
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(rows["block"] * 2**32) + sequence, offset=offset).drop(columns="block")

    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))
    kinds = ", ".join(f"{c} {t}" for c, t in pieces.dtypes)
    placed = (
        pieces.withColumn("block", block)
        .groupBy("block")
        .applyInPandas(fill, f"{kinds}, sequence_id long, offset long")
    )
    return placed.join(whole.select("__piece", "ids"), "__piece").drop("__piece") if with_ids else placed
