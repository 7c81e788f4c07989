"""Find license notices in texts by voting on the place where a notice begins.

Every three words in a row of a text look up the same three words in the known
notices.  A match at word ``p`` of the text and word ``a`` of a notice votes for
the diagonal ``p - a``, where the notice would begin.  Neighbouring diagonals are
one notice with words added or left out, and are merged.  A merged span is
accepted if its own words equal those of the notice but for one edit in every
eight words.

All steps are DataFrame functions.  The notices are few and go to every executor;
the texts are read once and never shuffled, only their matches are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
# One changed, added or missing word is allowed in every so many words.
WORDS_PER_EDIT = 8
# The notices are sent to every executor, so their words are limited.
MAX_NOTICE_WORDS = 100_000
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that are always found word by word, and the license each one names.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Common notices, as they stand in texts.
NOTICES = [
    ("all-rights-reserved", "all rights reserved"),
    ("agpl-3", "gnu affero general public license version 3"),
    (
        "apache-2",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided"
        " that the following conditions are met",
    ),
    ("cc-by", "cc by 4 0"),
    ("cc-by", "creative commons attribution 4 0 international"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc0", "cc0 1 0 universal"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-3", "gnu general public license v3"),
    ("lgpl", "gnu lesser general public license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and"
        " associated documentation files",
    ),
    ("mpl-2", "mozilla public license v 2 0"),
    ("mpl-2", "mozilla public license version 2 0"),
]


def words(text: Column) -> Column:
    """Words of a text, A-Z in lower case; a NULL text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(f"({WORD})"), F.lit(1))


def _grams(sequence: str) -> Column:
    """Every word with the two after it, and last an empty entry after the text's end."""
    size = F.size(sequence) + 1
    whole = F.array_append(sequence, F.lit(None).cast("string"))
    later = [F.slice(sequence, i, size) for i in range(2, GRAM + 1)]
    return F.arrays_zip(whole.alias("w1"), *[c.alias(f"w{i}") for i, c in enumerate(later, 2)])


def _placed_grams(texts: DataFrame, *kept: str) -> DataFrame:
    """``at``, ``gram`` (the words) and ``key`` (their hash) of all entries of ``words``."""
    placed = texts.select(*kept, F.posexplode(_grams("words")).alias("at", "gram"))
    return placed.withColumn("key", F.xxhash64("gram"))


def notice_grams(docs: DataFrame, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Places of all three-word strings in the notices; the empty entry belongs to notice -1."""
    rows = [
        F.struct(
            F.lit(i).alias("notice"),
            F.lit(label).alias("label"),
            F.lit(i < len(phrases)).alias("phrase"),
            F.lit(text).alias("text"),
        )
        for i, (label, text) in enumerate([*phrases, *notices])
    ]
    table = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
    table = table.withColumn("words", words(F.col("text"))).withColumn("length", F.size("words"))
    grams = _placed_grams(table, "notice", "label", "phrase", "length")
    inside = grams.where(F.col("at") <= F.col("length") - GRAM)
    end = grams.where("notice = 0 and at = length").withColumns({"notice": F.lit(-1), "at": F.lit(0)})
    return inside.union(end.select(inside.columns))


def scan_licenses(
    docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """License notices in every text.

    ``docs``: ``doc_id`` and ``text``; further columns are ignored.  ``phrases`` and
    ``notices`` are pairs of a label and words, of at least three and, for phrases,
    fewer than eight words.  Phrases only count where they stand word by word.

    Returns one row per row of ``docs``, also for repeated or NULL ids: ``doc_id``,
    ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of places of
    phrases and the smallest and largest word at which one begins; ``base_labels`` and
    ``labels``, those of the phrases and of all notices, sorted and joined by commas;
    ``score``, the largest share of a notice's three-word strings found in one place;
    ``spans``, the accepted places with their label and first and last word.  Without
    a notice the score is 0, labels are empty and places NULL.  A NULL text is empty;
    an empty table gives an empty result.
    """
    sizes = [len(text.split()) for _, text in [*phrases, *notices]]
    if not phrases or min(sizes) < GRAM or max(sizes[: len(phrases)]) >= WORDS_PER_EDIT:
        raise ValueError("phrases need 3 to 7 words, notices at least 3")
    if sum(sizes) > MAX_NOTICE_WORDS:
        raise ValueError(f"notices of more than {MAX_NOTICE_WORDS} words")
    known = notice_grams(docs, phrases, notices).select(
        "notice", "label", "phrase", "length", "key", F.col("at").alias("notice_at"), F.col("gram").alias("expected")
    )
    # Repeated ids stay apart by a number for each row.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words"))
    votes = (
        _placed_grams(texts, "row", "doc_id")
        .join(F.broadcast(known), "key")
        .withColumn("diagonal", F.col("at") - F.col("notice_at"))
        .repartition("row")
    )
    # Equal hashes only vote if the words behind them are equal.
    real = F.col("gram") == F.col("expected")
    diagonals = votes.groupBy("row", "doc_id", "notice", "label", "phrase", "length", "diagonal").agg(
        F.count_if(real | (F.col("notice") < 0)).alias("votes"),
        F.min("at").alias("first"),
        (F.max("at") + GRAM).alias("end"),
    )
    edits = F.floor(F.col("length") / WORDS_PER_EDIT)
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > edits
    spans = (
        diagonals.where("votes > 0")
        .withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(along))
        .groupBy("row", "doc_id", "notice", "label", "phrase", "length", "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("end").alias("end"))
    )
    full = F.col("length") - GRAM + 1
    accepted = (
        (F.col("notice") >= 0)
        & (F.col("votes") >= full - GRAM * edits)
        & (F.col("end") - F.col("first") <= F.col("length") + edits)
    )
    in_phrase = accepted & F.col("phrase")
    labels = [F.array_join(F.array_sort(F.collect_set(F.when(c, F.col("label")))), ",") for c in (in_phrase, accepted)]
    place = F.struct("first", "end", "label")
    found = spans.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("notice") < 0, F.col("first"))).cast("long").alias("n_words"),
        F.count_if(in_phrase).alias("n_base"),
        F.min(F.when(in_phrase, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(in_phrase, F.col("first"))).cast("long").alias("last_word"),
        labels[0].alias("base_labels"),
        labels[1].alias("labels"),
        F.coalesce(F.max(F.when(accepted, F.least(F.lit(1.0), F.col("votes") / full))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(accepted, place))).alias("spans"),
    )
    return found.drop("row")
