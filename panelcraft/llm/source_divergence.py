"""Compare how the sources of a corpus use words, language by language.

Equal texts of a language are brought together first and read once, weighted by
the number of times each source has them.  Words are counted within each task
before anything is shuffled; a language keeps those that enough of its documents
hold.  A word's share in a source is smoothed and in billionths, so that all
figures are exact integers.

Two sources differ by the sum over all kept words of (p - q)**2 / q, rounded down
for each word, with p and q the word's shares.  Most words are missing from most
sources.  Where one of the two lacks a word its share is the same for all such
words, so these are counted, not visited; only words that both have are joined.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.tables import join_small, stored

MIN_DOCUMENTS = 3
TOP_WORDS = 200
WHOLE = 1_000_000_000
# Counters of a task are passed on when they hold so many words.
HELD_WORDS = 400_000

# ASCII letters in lower case, other ASCII as a space, all further bytes unchanged.
_LETTERS = bytes(
    b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)
)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each word by language and source.

    An entry without a word stands for every source, also one without any words.
    """
    counts: dict = defaultdict(Counter)
    holders: dict = defaultdict(Counter)

    def passed_on() -> Iterator[pd.DataFrame]:
        for (lang, source), words in counts.items():
            held = holders[lang, source]
            yield pd.DataFrame(
                {
                    "lang": lang,
                    "source": source,
                    "word": [w.decode() for w in words],
                    "n": list(words.values()),
                    "documents": [held[w] for w in words],
                }
            )
        counts.clear()
        holders.clear()

    for batch in batches:
        for lang, text, sources in zip(batch["lang"], batch["text"], batch["sources"]):
            words = text.encode().translate(_LETTERS).split()
            once = set(words)
            for source, copies in ((s["source"], s["copies"]) for s in sources):
                group, held = counts[lang, source], holders[lang, source]
                group[b""] += 0
                if copies == 1:
                    group.update(words)
                    held.update(once)
                else:
                    for word, n in Counter(words).items():
                        group[word] += n * copies
                        held[word] += copies
            if sum(map(len, counts.values())) > HELD_WORDS:
                yield from passed_on()
    yield from passed_on()


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, word, n, documents`` of all words, equal texts read once.

    The empty word, with ``n = 0``, stands for each source of each language.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "text", "source")])
    named = named.withColumn("key", F.xxhash64("lang", "text"))
    repeated = stored(named.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-texts")
    entry = F.struct("source", F.lit(1).cast("long").alias("copies"))
    once = join_small(named, repeated, "key", "left_anti").select("lang", "text", F.array(entry).alias("sources"))
    # Texts that may be equal meet; each has at most one entry for each source.
    many = (
        join_small(named, repeated, "key", "left_semi")
        .groupBy("lang", "text", "source")
        .agg(F.count("*").alias("copies"))
        .groupBy("lang", "text")
        .agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    )
    found = once.union(many).mapInPandas(
        _count_words, "lang string, source string, word string, n long, documents long"
    )
    # All sources of a word stay together for the steps that follow.
    return (
        found.repartition("lang", "word")
        .groupBy("lang", "source", "word")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    )


def _share(n: Column, total: Column) -> Column:
    """Smoothed share of a word in billionths, exact for any count."""
    scaled = (n.cast("decimal(19,0)") + 1) * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", scaled, total.cast("decimal(19,0)")) + 1


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_WORDS) -> DataFrame:
    """Distance between the sources of each language, and the words that mark a source.

    ``docs``: ``lang``, ``source`` and ``text``, each NULL read as an empty string;
    further columns are ignored and repeated rows count.  Words are runs of letters
    and non-ASCII characters, with A-Z in lower case; a language keeps those in at
    least ``min_documents`` of its documents.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair``: for each source
    every other one of its language by falling distance, 0 if no word is kept.  Part
    ``term``: the ``top`` words that a source uses more than its whole language does,
    by their part of its distance from the language.  Ties go to the smaller item.
    An empty table gives an empty result.
    """
    everywhere = Window.partitionBy("lang", "word")
    counts = stored(
        word_counts(docs)
        .withColumn("held", F.sum("documents").over(everywhere))
        .withColumn("kept", (F.col("held") >= min_documents) & (F.col("word") != ""))
        .withColumn("all", F.sum("n").over(everywhere))
        .withColumn("first", F.col("source") == F.min("source").over(everywhere))
        .where("kept or word = ''")
        .select("lang", "source", "word", "n", "kept", "all", "first"),
        "word-counts",
    )
    in_source = F.sum(F.when(F.col("kept"), F.col("n")).otherwise(0))
    by_source = counts.groupBy("lang", "source").agg(
        in_source.alias("n"),
        F.count_if("kept").alias("present"),
        F.count_if(F.col("kept") & F.col("first")).alias("new"),
    )
    lang = Window.partitionBy("lang")
    size = F.sum("new").over(lang)
    sources = stored(
        by_source.select(
            F.monotonically_increasing_id().alias("id"),
            "lang",
            "source",
            "present",
            size.alias("vocabulary"),
            (F.col("n") + size).alias("total"),
            (F.sum("n").over(lang) + size).alias("lang_total"),
        ).withColumn("absent_share", F.when(F.col("total") > 0, _share(F.lit(0), F.col("total")))),
        "sources",
    )
    words = stored(
        join_small(counts.where("kept"), sources, ["lang", "source"]).select(
            "id",
            "lang",
            "source",
            "word",
            _share(F.col("n"), F.col("total")).alias("p"),
            _share(F.col("all"), F.col("lang_total")).alias("q"),
            F.col("absent_share").alias("p0"),
        ),
        "word-shares",
    )

    # Every two sources of a language, with what the words add that both lack.
    one = sources.select("lang", "id", "present", "vocabulary", F.col("absent_share").alias("p0"))
    other = sources.select(
        "lang", F.col("id").alias("item"), F.col("present").alias("item_present"), F.col("absent_share").alias("q0")
    )
    absent = F.col("vocabulary") - F.col("present") - F.col("item_present")
    pairs = one.join(other, "lang").where("id != item")
    neither = pairs.select("id", "item", F.coalesce(absent * _distance("p0", "q0"), F.lit(0)).alias("value"))
    # Words of one source as if the other lacked them: equal shares are counted once.
    shares = stored(words.groupBy("lang", "id", "p").agg(F.count("*").alias("n")), "shares")
    without = (
        join_small(shares, other, "lang")
        .where("id != item")
        .select("id", "item", (F.col("n") * _distance("p", "q0")).alias("value"))
    )
    within = (
        join_small(shares.select("lang", F.col("id").alias("item"), F.col("p").alias("q"), "n"), one, "lang")
        .where("id != item")
        .select("id", "item", (F.col("n") * _distance("p0", "q")).alias("value"))
    )
    # Words of both take the place of what the last two steps assumed.
    theirs = words.select("lang", "word", F.col("id").alias("item"), F.col("p").alias("q"), F.col("p0").alias("q0"))
    both = (
        words.select("lang", "word", "id", "p", "p0")
        .join(theirs, ["lang", "word"])
        .where("id < item")
        .groupBy("id", "item")
        .agg(
            F.sum(_distance("p", "q") - _distance("p", "q0") - _distance("p0", "q") + _distance("p0", "q0")).alias("there"),
            F.sum(_distance("q", "p") - _distance("q", "p0") - _distance("q0", "p") + _distance("q0", "p0")).alias("back"),
        )
    )
    back = both.select(F.col("item").alias("id"), F.col("id").alias("item"), F.col("back").alias("value"))
    summed = (
        neither.union(without)
        .union(within)
        .union(both.select("id", "item", "there"))
        .union(back)
        .groupBy("id", "item")
        .agg(F.sum("value").alias("value"))
    )
    names = sources.select("id", "lang", "source")
    distances = join_small(
        join_small(summed, names, "id"), names.select(F.col("id").alias("item"), F.col("source").alias("name")), "item"
    ).select("lang", "source", F.col("name").alias("item"), "value")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = words.where("p > q").select("lang", "source", F.col("word").alias("item"), _distance("p", "q").alias("value"))
    parts = [
        distances.withColumn("rank", F.row_number().over(ranked)).withColumn("part", F.lit("pair")),
        marks.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top).withColumn("part", F.lit("term")),
    ]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")
