"""The corpus operators against brute force on small tables with odd rows."""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcraft.llm import (
    mixing,
    near_copies,
    neighbours,
    packing,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    web_archives,
)
from panelcraft.llm.fingerprints import fingerprint, likeness

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string"


def words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(count)]


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts: near copies, equal texts, a shared passage, and odd ones."""
    base, passage = words(1, 300), " ".join(words(2, 120))
    edited = [*base[:150], "changed", *base[151:]]
    texts = [" ".join(base), " ".join(edited), " ".join(base), " ".join(base[:200])]
    texts += [" ".join([*words(10 + i, 60), passage, *words(30 + i, 60)]) for i in range(4)]
    texts += [None, "", " \n\t ", "one two", "One TWO", "é" * 900, "again " * 400, " ".join(words(5, 20_000))]
    return list(enumerate(texts, start=1))


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns clash with names that the operators use.
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "x", "y") for i, t in corpus()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_near_copies_match_all_pairs(spark, docs):
    sets = {}
    for i, text in corpus():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    lowest = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    lowest[i] = min(lowest[i], lowest[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copies(docs).collect()}
    assert got == {i: (len(sets[i]), lowest[i]) for i in sets}


def test_sketches_never_hide_a_similar_set():
    pick = np.random.default_rng(3)
    for size in (1, 4, 63, 64, 65, 130, 1000):
        base = pick.integers(0, 2**63, size * 2, dtype=np.uint64)
        for changed in (0, size // 10, size // 5):
            sets = [base[:size], base[: size - changed], base[changed : size + changed], base[size:]]
            sizes = np.array([len(s) for s in sets])
            marked = near_copies.may_be_linked(sizes, [near_copies.sketch(s) for s in sets], 80)
            for i, one in enumerate(sets):
                others = [set(s.tolist()) for k, s in enumerate(sets) if k != i]
                mine = set(one.tolist())
                assert marked[i] or not any(100 * len(mine & o) >= 80 * len(mine | o) for o in others)
    far = pick.integers(0, 2**63, (2, 500), dtype=np.uint64)
    assert not near_copies.may_be_linked(np.array([500, 500]), [near_copies.sketch(s) for s in far], 80).any()


def test_repeated_bytes_match_all_windows(docs):
    size, texts = 400, {i: (t or "").encode() for i, t in corpus()}
    seen: dict[bytes, int] = {}
    for text in texts.values():
        for at in range(len(text) - size + 1):
            seen[text[at : at + size]] = seen.get(text[at : at + size], 0) + 1
    for row in repeated_passages.remove_repeats(docs, size).collect():
        text = texts[row["doc_id"]]
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - size + 1):
            if seen[text[at : at + size]] > 1:
                gone[at : at + size] = True
        assert bytes(row["kept"]) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert row["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix(docs).select("source", "mix.*", mixing.word_count(F.col("text")).alias("words")).collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["words"] for r in own) == own[0]["source_size"]
        assert all(0 <= r["copies"] <= 3 for r in own)
        taken = sum(r["words"] * r["copies"] for r in own)
        assert abs(taken - own[0]["target"]) <= max(r["words"] for r in own) / 2 + 1
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r["words"] for r in rows))


def test_shards_are_even_and_the_shuffle_can_be_inverted(docs):
    rows = sharding.shard(docs, 4, seed=3).collect()
    assert sorted(r["slot"] * 4 + r["shard"] for r in rows) == list(range(len(rows)))
    back = sharding.permuted(np.array([r["slot"] * 4 + r["shard"] for r in rows]), len(rows), 3, back=True)
    assert back.tolist() == [r["row"] for r in rows]


def test_packed_pieces_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, capacity=256, with_ids=True).collect()
    found = {(r["doc_id"], r["piece"]): r for r in rows}
    for i, text in corpus():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 256):
            row = found.pop((i, start // 256))
            assert (row["start"], row["ids_crc32"]) == (start, zlib.crc32(ids[start : start + 256].tobytes()))
            assert row["ids"] == ids[start : start + 256].tolist()
    assert not found
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256


def test_word_tokenizer_agrees_on_unusual_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    mine = packing.WordTokenizer(path)
    texts = ["don't, it's... 'sup", "ΣΑΣ ας İ", "a<|endoftext|>b", "x²y½ 12,345 a_b", "\x1c a\x1db", "日本。ab́c!", "BİTTİ. (İ) Σ."]
    for text, ids in zip(texts, mine.encode(texts)):
        assert ids.tolist() == mine.tokenizer.encode(text, add_special_tokens=False).ids


def test_strict_personal_data():
    # All addresses and numbers are made up for the test.
    text = "é a.b@c.example.org 10.0.0.256 10.0.0.25 4111 1111 1111 1111 4111111111111112 +1 (555) 010-9999 @x"
    found = [(kind, text[a:b]) for a, b, kind in personal_data.strict_spans(text)]
    assert ("email", "a.b@c.example.org") in found and ("ip", "10.0.0.25") in found
    assert ("phone", "+1 (555) 010-9999") in found
    assert not any("256" in span or span == "4111111111111112" for _, span in found)
    assert personal_data.redacted("mail a@b.cc now", [(5, 11, "email")]) == "mail [EMAIL] now"
    assert personal_data.strict_spans("7" * 200_000) == []


def test_keys_are_redacted_and_ordinary_numbers_stay(spark):
    # All keys and numbers are made up for the test.
    pick = random.Random(7)
    keys = ["".join(pick.choices("0123456789abcdef", k=40)) for _ in range(302)]
    rows = [(i, f'so token = "{key}" stands well before {pick.randrange(10**11, 10**12)}') for i, key in enumerate(keys[:300])]
    rows += [(300, f"a row with {keys[300]} in it"), (301, f"see commit {keys[301]} of 2024-01-15")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for part in (table, table.where("doc_id < 3")):
        for r in personal_data.find_personal_data(part).collect():
            text = rows[r["doc_id"]][1]
            assert r["redacted"] == (text if r["doc_id"] == 301 else text.replace(keys[r["doc_id"]], "[OTHER]"))


def test_repeated_numbers_do_not_crowd_out_other_examples(spark):
    # All keys and numbers are made up for the test.
    pick = random.Random(8)
    texts = [f'token = "{"".join(pick.choices("0123456789abcdef", k=40))}"' for _ in range(300)]
    texts += [f"some {pick.randrange(10**11, 10**12)}" for _ in range(300)]
    table = spark.createDataFrame([(t,) for t in texts + texts[-10:] * 500], "text string")
    assert np.isfinite(personal_data.train(table, limit=400).threshold)


def test_spelled_out_addresses_and_named_numbers_are_personal(spark):
    # All addresses and numbers are made up for the test.
    text = "jo (at) example (dot) org, tel: 020 555 01 99, ISBN 978-3-16-148410-0, fax 2010-2015"
    model = personal_data.train(spark.createDataFrame([], "text string"))
    found = personal_data.find_spans(text, model)[1]
    # Only the trees decide: without them nothing is added.
    assert personal_data.find_spans(text, personal_data.BoostedTrees())[1] == []
    assert [text[a:b] for a, b, _ in found] == ["jo (at) example (dot) org", "020 555 01 99"]


def test_quality_separates_held_out_junk(spark):
    rows = []
    for i in range(400):
        good = i % 2 == 0
        text = " ".join(w if good else w.upper() + "!!" for w in words(i, 40))
        rows.append((i, text, "en", "s", len(text), "x", "y"))
    table = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int")
    got = quality.score_quality(table, labels).collect()
    assert all(r["keep"] == (r["doc_id"] % 2 == 0) for r in got) and len(got) == 400


def test_rows_with_repeated_or_missing_ids_are_dropped_one_by_one(spark, tmp_path):
    def saved(rows, schema, name):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    texts = [" ".join(words(i, 40)) for i in range(3)]
    ids = [(1, 0), (1, 0), (None, 0), (None, 1), (None, 1), (5, 2), (4, 2)]
    copies = saved([(i, texts[t], "en", "s", 9, "x", "y") for i, t in ids], SCHEMA, "copies.parquet")
    kept = corpus_pipeline.keep_one_copy(spark, copies, str(tmp_path))
    assert kept.columns == copies.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, texts[0]), (None, texts[1]), (4, texts[2])}
    assert kept.count() == 3

    rows = []
    for i in range(300):
        text = " ".join(w if i % 2 == 0 else w.upper() + "!!" for w in words(i, 40))
        rows.append((i if i < 200 else None, text, "en", "s", len(text), "x", "y"))
    saved([(i, 1 - i % 2) for i in range(200)], "doc_id long, quality int", "labels.parquet")
    good = corpus_pipeline.keep_good(spark, saved(rows, SCHEMA, "mixed.parquet"), str(tmp_path))
    assert good.count() == 150 and good.where("text like '%!!%'").count() == 0


def test_long_texts_go_to_python_in_small_batches(spark, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield batch.assign(size=batch["text"].str.len().sum())[["size"]][:1]

    monkeypatch.setenv("TOKENIZER_DIR", "unused")
    monkeypatch.setattr(corpus_pipeline, "pack", lambda docs, *_, **__: docs.mapInPandas(sizes, "size long"))
    long = spark.range(0, 600, 1, 1).select(F.expr("repeat('made up ', 5000)").alias("text"))
    found = [r["size"] for r in corpus_pipeline.pack_sequences(spark, long, "").collect()]
    assert sum(found) == 600 * 40_000 and max(found) < 5_000_000


def test_fingerprints_estimate_similarity(spark):
    base = words(1, 1000)
    pairs = [(" ".join(base), " ".join(base[:500] + words(2, 500)), 1 / 3), ("", None, 1.0), ("a b", "", 0.0)]
    # Texts of a single shingle, all different.
    pairs += [(f"one text {i}", f"another text {i}", 0.0) for i in range(200)]
    table = spark.createDataFrame(pairs, "a string, b string, expected double")
    for r in table.select("expected", likeness(fingerprint("a"), fingerprint("b")).alias("got")).collect():
        assert r["got"] == pytest.approx(r["expected"], abs=0.12)


def test_normalised_archive_reads_back_by_offset(spark, tmp_path):
    payloads = [b"", b"x" * 3_000_000, "é\r\n\r\nWARC/1.1".encode()]
    records = [
        web_archives.archive_record({"WARC-Type": "response", "WARC-Record-ID": f"<{i}>"}, p)
        for i, p in enumerate(payloads)
    ]
    whole = tmp_path / "whole.warc.gz"
    whole.write_bytes(gzip.compress(b"".join(records)))
    index = web_archives.normalise(spark.createDataFrame([(str(whole),)], "archive string"), str(tmp_path / "out"))
    for r in index.collect():
        with open(r["archive"], "rb") as f:
            f.seek(r["offset"])
            assert gzip.decompress(f.read(r["length"])) == records[int(r["record_id"][1:-1])]
    got = {r["record_id"]: (r["payload_bytes"], r["payload_digest"]) for r in web_archives.read_records(index).collect()}
    assert got == {f"<{i}>": (len(p), web_archives.payload_digest(p)) for i, p in enumerate(payloads)}


def test_nearest_vectors_match_brute_force(spark):
    rows = np.random.default_rng(0).normal(size=(300, 16)).astype(np.float32)
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "id long, vector array<float>")
    vectors = neighbours.prepared(table)
    found = neighbours.search(vectors, neighbours.neighbour_graph(vectors), vectors.where("id % 50 = 0"), k=5).collect()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    hits = 0
    for r in found:
        near = unit @ unit[r["query_id"]]
        near[r["query_id"]] = -2
        hits += r["id"] in np.argsort(-near)[:5]
        assert r["score"] == pytest.approx(near[r["id"]], abs=1e-12)
    assert len(found) == 30 and hits >= 27


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        near_copies.near_copies(none),
        repeated_passages.remove_repeats(none),
        mixing.mix(none),
        sharding.shard(none, 4),
        packing.pack(none, path),
        personal_data.find_personal_data(none),
        quality.score_quality(none, spark.createDataFrame([], "doc_id long, quality int")),
    ]
    vectors = neighbours.prepared(spark.createDataFrame([], "id long, vector array<float>"))
    results.append(neighbours.search(vectors, neighbours.neighbour_graph(vectors), vectors, k=5))
    assert [r.count() for r in results] == [0] * 8
