"""Find and redact personal data in texts.

Formats with a strict definition (email and IP addresses, payment cards, phone
numbers) are always found.  Beyond them, generous patterns propose spans that may
overlap: numbers in groups, keys, addresses spelled out.  Boosted trees score every
proposal by its format and by the words before it, which may name it (a token, a phone
number, a checksum); only proposals above a calibrated score are added.  The trees learn
from named proposals, from phone numbers without their plus sign and from ordinary
numbers.  Half of these examples hide the names, so that the format counts too.  Some
generated examples with names are always among them, since a corpus may hold few.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "other")

# Proposals that the trees are trained on, at most.
TRAINING_SPANS = 20_000
# Generated examples that are added to them.
GENERATED_SPANS = 1_000
# Share of proposals above the threshold that must be personal data, by held-out rows.
MIN_PRECISION = 0.995

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PROPOSALS = re.compile(
    r"(?<![0-9A-Za-z])\+?\(?[0-9][0-9 ().-]{5,40}[0-9](?![0-9A-Za-z])"
    r"|(?<![\w.])[A-Za-z0-9._-]{1,40} ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,40} ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z]{2,10}\b"
    r"|(?<![0-9A-Za-z])[0-9a-fA-F]{24,128}(?![0-9A-Za-z])"
)
_KEY = re.compile(r"[0-9a-fA-F]{24,}")
# Names directly before a span, as in ``api_key: "..."`` or ``phone number is ...``.
_LINK = r"""(?:[\s_-]*(?:number|no|nr|hash|value|is))?[\s"'`=:>.(\[]*$"""
_SECRET_NAME = re.compile(
    r"(?:token|secret|passw(?:or)?d|passphrase|credentials?|bearer"
    r"|(?:api|access|secret|private|auth|account|signing|encryption)[ _-]?key)" + _LINK,
    re.IGNORECASE,
)
_CONTACT_NAME = re.compile(
    r"\b(?:(?:tele|cell)?phone|tel|tel[eé]fono?|t[eé]l[eé]phone|mobile|fax|whatsapp"
    r"|e-?mail|mail|contact|ssn|social security)" + _LINK,
    re.IGNORECASE,
)
_ORDINARY_NAME = re.compile(
    r"(?:commit|revision|checksum|digest|hash|etag|\bsha-?[0-9]*|\bmd5|\bisbn(?:-1[03])?|\bissn|\bdoi|version"
    r"|\border|\binvoice|\bpages?)" + _LINK,
    re.IGNORECASE,
)
# Names of generated examples: of keys that are secret, of contacts, and of ordinary values.
SECRETS = ["token", "secret", "password", "api_key", "access key", "private key", "bearer"]
CONTACTS = ["phone", "tel", "mobile number", "fax", "cell phone", "whatsapp", "contact"]
ORDINARY = ["commit", "checksum", "sha256", "md5", "isbn", "order number", "invoice", "revision", "version", "page"]
_SIGNS_IN_BRACKETS = re.compile(r"[(\[]at[)\]].*[(\[]dot[)\]]")
# Dates and book numbers, which are grouped much like phone numbers.
_DATE_OR_BOOK = re.compile(
    r"\(?(?:(?:19|20)[0-9]{2}[-. ]+[01]?[0-9][-. ]"
    r"|[0-3]?[0-9][-. ][01]?[0-9][-. ](?:19|20)[0-9]{2}\b"
    r"|97[89][- ]?[0-9])"
)


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all strictly defined personal data, in that order.

    Per kind the leftmost matches that do not overlap; a match that fails its
    check is dropped with everything it covers.
    """
    found = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end(), "email"))
            last = match.end()
        at = text.find("@", max(last, at + 1))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in match.groups()):
            found.append((match.start(), match.end(), "ip"))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), match.end(), "card"))
    at = text.find("+")
    while at >= 0:
        match = _PHONE.match(text, at)
        if match and 10 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append((at, match.end(), "phone"))
        at = text.find("+", match.end() if match else at + 1)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def proposals(text: str) -> list[tuple[int, int]]:
    """Spans that may be personal data, from patterns that rather propose too much."""
    return [m.span() for m in _PROPOSALS.finditer(text)]


def named(text: str, start: int, end: int) -> bool | None:
    """Whether a proposal is called personal (True) or ordinary (False), if either."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    digits = sum(c.isdigit() for c in span)
    if _KEY.fullmatch(span):
        personal = _SECRET_NAME.search(before)
    elif not any(c.isalpha() for c in span):
        personal = 9 <= digits <= 15 and not _DATE_OR_BOOK.match(span) and _CONTACT_NAME.search(before)
    else:
        personal = _SIGNS_IN_BRACKETS.search(span) or _CONTACT_NAME.search(before)
    if personal:
        return True
    return False if _ORDINARY_NAME.search(before) else None


def example(text: str, start: int, end: int) -> bool | None:
    """Whether a proposal that is no strict find can teach what is personal; None if it is open.

    Without a name, keys, spelled-out addresses and numbers grouped like phone
    numbers may be either.  Other numbers are ordinary.
    """
    known = named(text, start, end)
    span = text[start:end]
    if known is not None or any(c.isalpha() for c in span):
        return known
    like_phone = 9 <= sum(c.isdigit() for c in span) <= 15 and len(re.findall("[0-9]+", span)) > 2
    return None if like_phone and not _DATE_OR_BOOK.match(span) else False


# Features at the end that tell what the words before a span call it.
NAME_FEATURES = 3


def span_features(text: str, start: int, end: int) -> list[float]:
    """Format of a span, without a leading plus sign, digits around it, and its names."""
    name = text[max(0, start - 40) : start]
    start += text[start] == "+"
    span, before, after = text[start:end], text[max(0, start - 20) : start], text[end : end + 20]
    digits = sum(c.isdigit() for c in span)
    groups = [g for g in re.split(r"[^0-9A-Za-z]+", span) if g]
    return [
        len(span),
        digits,
        digits / len(span),
        sum(c.isalpha() for c in span),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        span.count("."),
        span.count("-") + span.count(" "),
        float("(" in span),
        sum(c.isdigit() for c in before),
        sum(c.isdigit() for c in after),
        float(_DATE_OR_BOOK.match(span) is not None),
        float(_SIGNS_IN_BRACKETS.search(span) is not None),
        *[float(p.search(name) is not None) for p in (_SECRET_NAME, _CONTACT_NAME, _ORDINARY_NAME)],
    ]


def generated_examples(count: int = GENERATED_SPANS) -> tuple[list[list[float]], list[float]]:
    """Features of random keys, numbers and spelled-out addresses after a name, and what they are."""
    pick = random.Random(3)
    features, personal = [], []
    while len(personal) < count:
        key = "".join(pick.choices("0123456789abcdef", k=pick.choice([32, 40, 64])))
        digits = "".join(pick.choices("0123456789", k=pick.randint(6, 13)))
        cuts = sorted(pick.sample(range(2, len(digits) - 2), pick.randint(0, min(3, len(digits) - 5))))
        grouped = pick.choice(" -.").join(digits[a:b] for a, b in zip([0, *cuts], [*cuts, None]))
        date = f"{pick.randint(1950, 2049)}-{pick.randint(1, 12):02d}-{pick.randint(1, 28):02d}"
        address = f"{''.join(pick.choices('abcdefghij', k=5))} (at) {''.join(pick.choices('klmnop', k=6))} (dot) org"
        name, span = pick.choice(
            [
                (pick.choice(SECRETS), key),
                (pick.choice(CONTACTS), grouped),
                (pick.choice(ORDINARY), key),
                (pick.choice(ORDINARY), grouped),
                (pick.choice(["", *CONTACTS]), date),
                ("some", digits),
                (pick.choice(["write to", *CONTACTS]), address),
            ]
        )
        text = f"as {name}{pick.choice([' ', ': ', ' = '])}{span} shows"
        start = text.index(span)
        features.append(span_features(text, start, start + len(span)))
        personal.append(float(bool(example(text, start, start + len(span)))))
    return features, personal


class BoostedTrees:
    """Gradient-boosted two-level trees for a yes-or-no answer, calibrated on held-out rows."""

    def __init__(self, rounds: int = 40, rate: float = 0.3, leaf: float = 5.0):
        self.rounds, self.rate, self.leaf = rounds, rate, leaf
        self.trees: list[tuple] = []
        self.start, self.threshold = 0.0, np.inf

    def _split(self, x: np.ndarray, grad: np.ndarray, hess: np.ndarray) -> tuple[int, float]:
        """Feature and value that separate the gradients best."""
        best = (0.0, 0, np.inf)
        for f in range(x.shape[1]):
            order = np.argsort(x[:, f], kind="stable")
            values, g, h = x[order, f], np.cumsum(grad[order]), np.cumsum(hess[order])
            cuts = np.flatnonzero(values[1:] != values[:-1])
            if len(cuts):
                gain = g[cuts] ** 2 / (h[cuts] + self.leaf) + (g[-1] - g[cuts]) ** 2 / (h[-1] - h[cuts] + self.leaf)
                i = int(np.argmax(gain))
                gain_here = gain[i] - g[-1] ** 2 / (h[-1] + self.leaf)
                if gain_here > best[0]:
                    best = (gain_here, f, (values[cuts[i]] + values[cuts[i] + 1]) / 2)
        return best[1:]

    def fit(self, x: np.ndarray, y: np.ndarray, min_precision: float) -> BoostedTrees:
        """Train on four of five rows and set the threshold on the rest."""
        held = np.arange(len(y)) % 5 == 4
        if min(y[~held].sum(), (1 - y[~held]).sum()) < 10:
            return self
        a, b = x[~held], y[~held]
        self.start = float(np.log(b.mean() / (1 - b.mean())))
        score = np.full(len(b), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            grad, hess = b - p, p * (1 - p)
            root = self._split(a, grad, hess)
            left = a[:, root[0]] <= root[1]
            sides = []
            for side in (left, ~left):
                f, cut = self._split(a[side], grad[side], hess[side]) if side.any() else (0, np.inf)
                low = side & (a[:, f] <= cut)
                high = side & ~low
                sides.append((f, cut, *(self.rate * grad[m].sum() / (hess[m].sum() + self.leaf) for m in (low, high))))
            self.trees.append((root, *sides))
            score += self._tree(self.trees[-1], a)
        scores, truth = self.score(x[held]), y[held]
        order = np.argsort(-scores, kind="stable")
        precision = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
        # Rows of equal score are accepted together or not at all.
        last = np.append(np.diff(scores[order]) != 0, True)
        good = np.flatnonzero((precision >= min_precision) & last)
        if len(good) and good[-1] >= 20:
            # Halfway to the best row that is left out.
            edge = scores[order[good[-1] : good[-1] + 2]]
            self.threshold = max(0.0, float(edge.mean()))
        return self

    @staticmethod
    def _tree(tree: tuple, x: np.ndarray) -> np.ndarray:
        (feature, cut), low, high = tree
        sides = [np.where(x[:, f] <= c, a, b) for f, c, a, b in (low, high)]
        return np.where(x[:, feature] <= cut, *sides)

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.start + sum((self._tree(t, x) for t in self.trees), np.zeros(len(x)))


def _free(text: str, spans: list[tuple[int, int]], strict: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Proposals that overlap no strict find; a key may hold digits that happen to pass as a card."""
    return [
        span
        for span in spans
        if not any(s < span[1] and span[0] < e for s, e, _ in strict) or _KEY.fullmatch(text, *span)
    ]


def train(docs: DataFrame, limit: int = TRAINING_SPANS, min_precision: float = MIN_PRECISION) -> BoostedTrees:
    """Fit the trees on at most ``limit`` different proposals, chosen by a hash of their text.

    Phone numbers and proposals that are named as personal are examples of
    personal data; those named as ordinary and plain numbers are not.  Proposals
    that may be either are left out.  However often a span is repeated, it counts
    once, so that a number found all over a corpus does not crowd out the others.
    """

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = proposals(text)
                strict = strict_spans(text) if spans else []
                phones = {(s, e) for s, e, kind in strict if kind == "phone"}
                labels = {span: True for span in spans if span in phones}
                labels |= {span: example(text, *span) for span in _free(text, spans, strict)}
                for span, personal in labels.items():
                    if personal is not None:
                        digest = hashlib.blake2b(text[slice(*span)].encode(), digest_size=7).digest()
                        features = span_features(text, *span)
                        if digest[-1] % 2:
                            features[-NAME_FEATURES:] = [0.0] * NAME_FEATURES
                        rows.append((int.from_bytes(digest), float(personal), features))
            yield pd.DataFrame(rows, columns=["pick", "personal", "features"])

    rows = (
        docs.select(F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(examples, "pick long, personal double, features array<double>")
        .groupBy("pick", "personal")
        .agg(F.min("features").alias("features"))
        .orderBy("pick", "personal")
        .limit(limit)
        .collect()
    )
    features, personal = generated_examples()
    x = np.array([*features, *[r["features"] for r in rows]])
    y = np.array([*personal, *[r["personal"] for r in rows]])
    return BoostedTrees().fit(x, y, min_precision)


def find_spans(text: str, model: BoostedTrees) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Strict spans, and those together with the proposals that the model accepts."""
    strict = strict_spans(text)
    free, added = _free(text, proposals(text), strict), []
    if free and np.isfinite(model.threshold):
        scores = model.score(np.array([span_features(text, *s) for s in free]))
        added = [(*s, "other") for s, score in zip(free, scores) if score >= model.threshold]
    return strict, sorted(strict + added, key=lambda s: (s[0], KINDS.index(s[2])))


def listed(spans: list[tuple[int, int, str]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span replaced by its kind; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """The same documents with all personal data in ``text`` replaced by its kind."""
    model = train(docs) if model is None else model

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t and redacted(t, find_spans(t, model)[1]))

    return docs.withColumn("text", clean("text"))


def find_personal_data(docs: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Personal data in every document.

    ``docs``: ``doc_id`` and ``text``; further columns are ignored.  Returns
    ``doc_id``, the number of strict finds per kind (``n_email, n_ip, n_card,
    n_phone``), ``base_spans`` and ``spans`` (strict finds, and all finds) and
    the ``redacted`` text.  Offsets count code points.  A NULL text has no spans
    and stays NULL.  Repeated rows get the same result each.
    """
    model = train(docs) if model is None else model

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                strict, spans = find_spans(text or "", model)
                counts = [sum(s[2] == kind for s in strict) for kind in KINDS[:4]]
                rows.append((doc, *counts, listed(strict), listed(spans), text and redacted(text, spans)))
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_spans", "spans", "redacted"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        search,
        f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, "
        "base_spans string, spans string, redacted string",
    )
