"""License notices, tokenizer alignment and source comparison against direct computations.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from panelcraft.llm import alignment, licenses, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARIES = os.environ["TOKENIZER_DIR"]

ROWS = [
    (1, "Released Under the MIT-License. under the mit license", "en", "web"),
    (2, "cc by nc, CC BY NC cc by", "en", "web"),
    (2, "cc by nc, CC BY NC cc by", "en", "web"),
    (None, "Ünder THE mit licenseÜ apache (license) version 2", "en", None),
    (3, "", "en", "books"),
    (4, None, None, "books"),
    (5, "  tabs\tand   spaces ▁ <|endoftext|> <s> ＡＢ ﬁ \u0000 end", "en", "code"),
    (6, "日本語のテキスト 😀 naïve café" * 3, "ja", "code"),
    (7, "a" * 3000 + " " + "=-" * 500 + "\n\n\n", "", "code"),
    (8, "this work is licensed under the GNU General Public License, version 2.", "en", "code"),
    (9, "cc by nc, CC BY NC cc by", "en", "code"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(*r, "clash") for r in ROWS], "doc_id long, text string, lang string, source string, words string"
    )


def by_text(rows, values):
    return Counter((r["doc_id"], *(r[v] for v in values)) for r in rows)


def test_licenses_equal_a_direct_search(docs):
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    expected = Counter()
    for doc, text, _, _ in ROWS:
        words = re.findall(licenses.WORD, (text or "").translate(LOWER))
        at = [
            (i, label)
            for label, phrase in licenses.PHRASES
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in at] or [None]
        labels = ",".join(sorted({label for _, label in at}))
        expected[doc, len(words), len(at), min(starts), max(starts), labels] += 1
    found = licenses.scan_licenses(docs).collect()
    assert by_text(found, columns) == expected
    other = {r["doc_id"]: (r["labels"], r["score"]) for r in found}
    assert other[8] == ("gpl-2", 1.0) and other[5] == ("", 0.0)


def test_an_edited_notice_is_found_and_a_short_part_is_not(spark):
    notice = dict(licenses.NOTICES)["bsd"].split()
    edited = [*notice[:5], "also", *notice[5:12], "changed", *notice[13:]]
    rows = [(1, " ".join(["x"] * 9 + edited + ["y"] * 9)), (2, " ".join(notice[:12]))]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1]["labels"] == "bsd" and 0.5 < found[1]["score"] < 1
    assert (found[1]["spans"][0]["first"], found[1]["spans"][0]["end"]) == (9, 9 + len(edited))
    assert found[2]["labels"] == ""


def test_licenses_of_an_empty_table_and_of_short_phrases(docs):
    assert licenses.scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        licenses.scan_licenses(docs, phrases=[("x", "two words")])


def _direct_groups(text, tokenizer, pieces):
    """Groups of ids that end at the same byte, or None if a tokenizer changes the text."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    bytes_a = [bytes(letters[c] for c in tokenizer.id_to_token(i)) for i in a]
    bytes_b = [
        bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()
        for p in map(pieces.id_to_piece, b)
    ]
    if not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
        return None
    ends = [[sum(map(len, side[: i + 1])) for i in range(len(side))] for side in (bytes_a, bytes_b)]
    groups, begin = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, e in zip(ids, es) if begin < e <= end] for ids, es in ((a, ends[0]), (b, ends[1]))))
        begin = end
    return groups


def test_alignment_equals_a_direct_one(docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(VOCABULARIES, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(VOCABULARIES, "piece_bpe_32k.model"))
    groups = [_direct_groups(text, tokenizer, pieces) if text else None for _, text, _, _ in ROWS]
    links = [[(a, b) for left, right in g or [] for a in left for b in right] for g in groups]
    held = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = Counter()
    for (doc, *_), g, pairs in zip(ROWS, groups, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g or [])
        expected[
            doc,
            sum(len(a) for a, _ in g or []),
            sum(len(b) for _, b in g or []),
            len(g or []),
            len(pairs),
            sum(held[p] == most[p[0]] for p in pairs),
            sum(held[p] for p in pairs),
            hashlib.sha256(text.encode()).hexdigest() if g else "",
        ] += 1
    paths = [os.path.join(VOCABULARIES, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    found = alignment.align_tokenizers(docs, *paths)
    assert by_text(found.collect(), found.columns[1:]) == expected
    assert sum(g is None for g in groups) >= 3 and any(len(a) > 1 and len(b) > 1 for g in groups if g for a, b in g)
    assert alignment.align_tokenizers(docs.limit(0), *paths).collect() == []


def _direct_differences(rows, min_documents, top):
    words, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        words[lang, source].update(found)
        held[lang].update(set(found))
        sources[lang].add(source)
    for lang, names in sources.items():
        kept = [w for w, n in held[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // total for w in kept}

        whole = shares(sum((words[lang, s] for s in names), Counter()))
        each = {s: shares(words[lang, s]) for s in names}
        for s, p in each.items():
            pairs = [(sum((p[w] - q[w]) ** 2 // q[w] for w in kept), o) for o, q in each.items() if o != s]
            marks = [
                ((p[w] - whole[w]) ** 2 // whole[w], w) for w in kept if words[lang, s][w] and p[w] > whole[w]
            ]
            for part, found, limit in (("pair", pairs, None), ("term", marks, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                yield from ((lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:limit], 1))


@pytest.mark.parametrize("min_documents", [1, 3])
def test_source_differences_equal_a_direct_computation(spark, docs, min_documents):
    more = [(i, f"The word {'abc'[i % 3]} {'xyz'[i % 2]} É {i}", "en", f"s{i % 4}") for i in range(40)]
    table = docs.drop("words").union(spark.createDataFrame(more, "doc_id long, text string, lang string, source string"))
    found = source_divergence.source_divergence(table, min_documents, top=5).collect()
    assert Counter(map(tuple, found)) == Counter(_direct_differences(ROWS + more, min_documents, 5))


def test_source_differences_of_an_empty_table(docs):
    assert source_divergence.source_divergence(docs.limit(0)).collect() == []
