"""Tell good documents from junk by co-training on two views.

One classifier sees only the text's content, the other only its metadata.  Both
start from the labelled documents.  In each round, each gives its confident verdicts
on all unlabelled documents to the other as further training rows.  At the end both are
calibrated on labelled documents that neither was trained on, and their combination
scores every document.

Every step of a fit is one Spark job over the documents' features: each task adds up
gradients and cross products, and the driver gets their sums, whatever the number of
documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.tables import join_small, stored

# Labelled documents, kept out of training, that the views are calibrated on, at most.
CALIBRATION_DOCS = 20_000
ROUNDS = 3
# Steps of a fit in one round, which begins where the last one ended.
STEPS = 8
# How sure a view must be of a verdict that it passes on, and how much such verdicts
# count: less than labels each, and together no more than all labels.
MIN_CONFIDENCE = 0.95
PASSED_WEIGHT = 0.3
# Documents less likely to be good than this are rejected.
MIN_SCORE = 0.5

TEXT_FEATURES = 10
# Words are counted in so many groups, by a hash.
WORD_GROUPS = 64
VIEWS = ("content", "meta")
LANGUAGES = ("en", "de", "fr", "es")
_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()-]")
_UPPER = re.compile(r"[^\W\d_a-zß-öø-ÿ]")


def text_features(text: str) -> list[float]:
    """How the text is written, from its words, lines and characters, and which words it uses."""
    words = text.split()
    if not words:
        return [0.0] * (TEXT_FEATURES + WORD_GROUPS)
    lines = [line for line in text.split("\n") if line]
    symbols = len(_SYMBOLS.findall(text))
    counts = Counter(words)
    groups = [0.0] * WORD_GROUPS
    for word, n in counts.items():
        groups[crc32(word.encode()) % WORD_GROUPS] += n / len(words)
    return [
        symbols / len(words),
        len(_UPPER.findall(text)) / len(text),
        text.count("|") / len(words),
        text.count("!") / len(words),
        counts.most_common(1)[0][1] / len(words),
        len(counts) / len(words) ** 0.9,
        sum(a == b for a, b in zip(words, words[1:])) / len(words),
        1 - len(set(lines)) / max(len(lines), 1),
        len(text) / len(words) / 10,
        np.log1p(len(words)) / 10,
        *groups,
    ]


def metadata_features() -> list[Column]:
    """Language, length and source of a document as numbers."""
    length = F.log1p(F.coalesce(F.greatest("n_chars", F.lit(0)), F.lit(0)))
    source = F.xxhash64(F.coalesce("source", F.lit("")))
    known = [F.coalesce((F.col("lang") == lang).cast("double"), F.lit(0.0)) for lang in LANGUAGES]
    hashed = [(F.pmod(source, F.lit(8)) == i).cast("double") for i in range(8)]
    return [*known, *hashed, length / 10, length * length / 100]


def document_views(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id`` and carried columns with the features of both views, ``content`` and ``meta``."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content = [text_features(t) for t in batch["text"]]
            yield batch.drop(columns="text").assign(content=content)

    names = ["doc_id", *carried]
    kinds = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in names)
    return docs.select(
        *names, F.coalesce("text", F.lit("")).alias("text"), F.array(*metadata_features()).alias("meta")
    ).mapInPandas(describe, f"{kinds}, meta array<double>, content array<double>")


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1e-2) -> np.ndarray:
    """Coefficients of a logistic regression, the intercept last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    keep = ridge * np.eye(x.shape[1])
    keep[-1, -1] = 1e-6
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + keep
        step = np.linalg.solve(hessian, x.T @ (weight * (y - p)) - keep @ beta)
        beta += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def _linear(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return x @ beta[:-1] + beta[-1]


def _view_sums(table: DataFrame, betas: list[np.ndarray], teachers: list[np.ndarray] | None) -> dict:
    """Rows, gradient and cross products of each view, over labels and over the other view's verdicts.

    Keys are the view and 0 for labelled rows, 1 and 2 for rows that the other view's
    ``teachers`` coefficients call good and bad.
    """
    sure = np.log(MIN_CONFIDENCE / (1 - MIN_CONFIDENCE))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            xs = [np.column_stack([np.stack(batch[v].to_numpy()), np.ones(len(batch))]) for v in VIEWS]
            label = batch["label"].to_numpy(float)
            free = np.isnan(label)
            for i, x in enumerate(xs):
                parts = [(~free & ~batch["held"].to_numpy(bool), label)]
                if teachers:
                    verdict = xs[1 - i] @ teachers[1 - i]
                    parts += [(free & (verdict >= sure), 1.0), (free & (verdict <= -sure), 0.0)]
                for part, (rows, truth) in enumerate(parts):
                    own = x[rows]
                    p = 1 / (1 + np.exp(-np.clip(own @ betas[i], -30, 30)))
                    rest = (truth[rows] if part == 0 else truth) - p
                    cross = (own * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ own
                    found = np.concatenate([[len(own)], rest @ own, cross[np.triu_indices(x.shape[1])]])
                    sums[i, part] = sums.get((i, part), 0) + found
        for (i, part), found in sums.items():
            yield pd.DataFrame({"view": [i], "part": [part], "sums": [found]})

    rows = (
        table.select(*VIEWS, "label", "held")
        .mapInPandas(add_up, "view int, part int, sums array<double>")
        .select("view", "part", F.posexplode("sums").alias("place", "value"))
        .groupBy("view", "part", "place")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    return {key: g.sort_values("place")["value"].to_numpy() for key, g in rows.groupby(["view", "part"])}


def co_train(table: DataFrame, sizes: list[int], rounds: int = ROUNDS) -> list[np.ndarray]:
    """Coefficients of each view's classifier, the intercept last.

    ``table`` is stored and holds the features of the VIEWS, of the given ``sizes``,
    ``label`` (1, 0 or NULL) and ``held``, which keeps a labelled row out of training.
    """
    betas, teachers = [np.zeros(n + 1) for n in sizes], None
    for _ in range(rounds + 1):
        for _ in range(STEPS):
            sums, largest = _view_sums(table, betas, teachers), 0.0
            for i, beta in enumerate(betas):
                k = len(beta)
                ridge = np.append(np.full(k - 1, 1e-2), 1e-6)
                gradient, cross = -ridge * beta, np.diag(ridge)
                labelled = sums[i, 0][0]
                for part in range(3):
                    if (i, part) in sums and sums[i, part][0]:
                        found = sums[i, part]
                        weight = 1.0 if part == 0 else PASSED_WEIGHT * min(1.0, labelled / found[0])
                        upper = np.zeros((k, k))
                        upper[np.triu_indices(k)] = found[1 + k :]
                        cross += weight * (upper + np.triu(upper, 1).T)
                        gradient += weight * found[1 : 1 + k]
                step = np.clip(np.linalg.solve(cross, gradient), -20, 20)
                beta += step
                largest = max(largest, np.abs(step).max())
            if largest < 0.01:
                break
        teachers = [beta.copy() for beta in betas]
    return betas


def score_quality(
    docs: DataFrame, labels: DataFrame, max_calibration: int = CALIBRATION_DOCS, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Probability that each document is good.

    ``docs``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``; ``labels``:
    ``doc_id`` and ``quality`` (1 good, 0 bad).  Further columns are ignored.
    Returns ``doc_id``, the ``carried`` columns of ``docs``, ``score`` and ``keep``.  All
    documents take part in the training and are scored; about every fifth labelled one
    is kept out of it, and at most ``max_calibration`` of these, chosen by a hash of
    their ids, calibrate the result.  A document without words is scored like any
    other.  With fewer than 20 labels of either kind, or none of a kind to calibrate
    with, all are kept with a score of NULL.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    pick = F.xxhash64("doc_id")
    held = F.col("label").isNotNull() & (F.pmod(pick, F.lit(5)) == 0)
    views = stored(
        join_small(document_views(docs, *carried), stored(known, "labels"), "doc_id", "left").withColumn("held", held),
        "views",
    )
    counts = views.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    calibration = views.where("held").orderBy(pick).limit(max_calibration).select("label", *VIEWS).collect()
    truth = np.array([r["label"] for r in calibration])
    if min(counts) < 20 or len(set(truth)) < 2:
        return views.select("doc_id", *carried, F.lit(None).cast("double").alias("score"), F.lit(True).alias("keep"))
    betas = co_train(views, [len(calibration[0][v]) for v in VIEWS])
    outputs = np.column_stack([_linear(np.array([r[v] for r in calibration]), b) for v, b in zip(VIEWS, betas)])
    final = fit_logistic(np.clip(outputs, -10, 10), truth, ridge=0.1)
    weights = np.concatenate([final[i] * beta[:-1] for i, beta in enumerate(betas)])
    offset = float(final[-1] + sum(final[i] * beta[-1] for i, beta in enumerate(betas)))
    joined = F.concat(*VIEWS)
    weighted = F.zip_with(joined, F.array(*[F.lit(float(b)) for b in weights]), lambda a, b: a * b)
    total = F.aggregate(weighted, F.lit(offset), lambda a, b: a + b)
    score = 1 / (1 + F.exp(-total))
    return views.select("doc_id", *carried, score.alias("score")).withColumn("keep", F.col("score") >= MIN_SCORE)
