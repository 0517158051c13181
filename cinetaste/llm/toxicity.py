"""Toxic spans and document scores from a linear-chain conditional random field.

Documents carry labels, tokens do not. So tokens are labelled first: in toxic documents, those whose
word or word beginning is far more frequent there than in clean ones. The field then learns to tag
tokens from what they look like and from their neighbours. Forward-backward marginals give the
offending spans, and a logistic curve over a document's marginals gives its score.

The model is fitted on a bounded sample of labelled documents; every document is scored whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weights for hashed features; words per part of a text, all parts being worked on at once.
SLOTS, CHAIN = 1 << 18, 64
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def slots(word: str) -> tuple[int, int, int, int]:
    """Feature slots of a word: itself and its first four, five and six letters, without case."""
    word = EDGES.sub("", word.lower())
    return tuple(zlib.crc32(f"{n}:{word[:n]}".encode("utf-8", "surrogatepass")) % SLOTS for n in (99, 4, 5, 6))


class Tagger:
    """The field: feature weights for the toxic tag, a bias, and log-odds of moving between tags."""

    def __init__(self, weights: np.ndarray, bias: float, moves: np.ndarray, curve: np.ndarray):
        self.weights, self.bias, self.moves, self.curve = weights, bias, moves, curve
        self.known: dict[str, float] = {}

    def score_of(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 300_000:
                self.known.clear()  # bounds a worker's memory
            found = self.known[word] = float(self.weights[list(slots(word))].sum()) + self.bias
        return found

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """For every text the probability of each of its words to be toxic."""
        words = [x.split() for x in texts]
        flat = np.fromiter((self.score_of(w) for x in words for w in x), float)
        sizes = np.array([len(x) for x in words], int)
        marginals = chain_marginals(flat, sizes, self.moves)[0]
        return np.split(marginals, np.cumsum(sizes)[:-1])

    def document_score(self, marginals: np.ndarray) -> float:
        return float(_logistic(summary(marginals) @ self.curve))


def summary(marginals: np.ndarray) -> np.ndarray:
    """A constant, the expected number of toxic words on a log scale, and the clearest one."""
    return np.array([1.0, np.log1p(marginals.sum()), marginals.max(initial=0.0)])


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chain_marginals(scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag at every word, and expected moves between tags (2 x 2).

    Texts of ``sizes`` words lie end to end in ``scores``. Long ones are cut into parts, and all
    parts advance together, once for either tag before them. Messages are then handed on from part
    to part, so the result is that of whole texts.
    """
    starts = np.cumsum(sizes) - sizes
    parts = -(-sizes // CHAIN)
    owner = np.repeat(np.arange(len(sizes)), parts)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * CHAIN
    first, length = starts[owner] + offset, np.minimum(CHAIN, sizes[owner] - offset)
    if not len(first):
        return np.zeros(0), np.zeros((2, 2))
    at = first + np.arange(CHAIN)[:, None]
    inside = np.arange(CHAIN)[:, None] < length
    e = np.where(inside, scores[np.minimum(at, len(scores) - 1)], 0.0)
    go = np.exp(moves)
    emit = np.exp(np.clip(e, -30, 30))
    n, opens = len(first), offset == 0
    # Messages by tag before the part and own tag. They are kept as shares, so they never leave the range of doubles.
    either = np.empty((CHAIN, 2, 2, n))
    for t in range(CHAIN):
        new = np.where(opens, 1.0, go[:, :, None]) if t == 0 else np.einsum("sin,ij->sjn", either[t - 1], go)
        new[:, 1] *= emit[t]
        either[t] = new / new.sum(axis=(0, 1))
    whole = either[length - 1, :, :, np.arange(n)]
    before, after = np.full((n, 2), 0.5), np.ones((n, 2))
    heads = np.flatnonzero(opens)
    rest = parts[parts > 0]
    for k in range(1, rest.max()):
        at_k = heads[rest > k] + k
        new = np.einsum("ns,nsj->nj", before[at_k - 1], whole[at_k - 1])
        before[at_k] = new / new.sum(axis=1, keepdims=True)
    for k in range(rest.max() - 1, 0, -1):
        at_k = heads[rest > k] + k
        new = np.einsum("nsj,nj->ns", whole[at_k], after[at_k])
        after[at_k - 1] = new / new.sum(axis=1, keepdims=True)
    before, after = before.T, after.T
    ahead = (either * before[None, :, None]).sum(axis=1)
    marginals, pairs = np.empty((CHAIN, n)), np.zeros((2, 2))
    back = after
    for t in range(CHAIN - 1, -1, -1):
        both = ahead[t] * back
        marginals[t] = both[1] / both.sum(axis=0)
        own = back * np.stack([np.ones(n), emit[t]])
        joint = (ahead[t - 1] if t else before)[:, None] * go[:, :, None] * own[None]
        pairs += (joint / joint.sum(axis=(0, 1)) * (inside[t] if t else ~opens)).sum(axis=2)
        new = go @ own
        # Beyond the end of a text there is nothing to tell.
        back = np.where(inside[t], new / new.sum(axis=0), after)
    out = np.empty(len(scores))
    out[at[inside]] = marginals[inside]
    return out, pairs


def fit(texts: list[str], toxic: np.ndarray, shares: np.ndarray, rounds: int = 60, min_ratio: float = 20.0,
        max_chance: float = 1e-3) -> Tagger:
    """Fit the field and the document curve; ``shares`` weigh the sample's rows to the true classes.

    A feature marks toxic tokens if three toxic documents or more have it, ``min_ratio`` times as
    often as clean ones, and chance would deal it so with a probability of at most ``max_chance``. Copies of a document count once
    there, or else any of its words would look telling.
    """
    index: dict[str, int] = {}
    copies, parts = [], []
    for text in texts:
        own = text.split()
        copies.append(_copy_key(own))
        parts.append(np.fromiter((index.setdefault(w, len(index)) for w in own), np.int32, len(own)))
    words = np.concatenate([np.zeros(0, np.int32), *parts])
    sizes = np.array([len(x) for x in parts], int)
    owner = np.repeat(np.arange(len(parts)), sizes)
    table = np.array([slots(w) for w in index], int).reshape(-1, 4)
    # Documents of each class that have a feature.
    seen = np.unique(np.concatenate([owner * SLOTS + table[words, k] for k in range(4)])) if len(words) else np.zeros(0, int)
    single = np.zeros(len(parts), bool)
    single[np.unique(np.array(copies, int), return_index=True)[1]] = True
    n_bad, n_good = (single & (toxic == 1)).sum(), (single & (toxic == 0)).sum()
    seen = seen[single[seen // SLOTS]]
    bad = np.bincount(seen[toxic[seen // SLOTS] == 1] % SLOTS, minlength=SLOTS)
    good = np.bincount(seen[toxic[seen // SLOTS] == 0] % SLOTS, minlength=SLOTS)
    telling = (bad >= 3) & (chance(bad, good, n_bad / max(1, n_bad + n_good)) <= max_chance) & (
        (bad + 0.5) / (n_bad + 1) >= min_ratio * (good + 0.5) / (n_good + 1))
    labels = (telling[table].any(axis=1)[words] & (toxic[owner] == 1)).astype(float)

    tagger = Tagger(np.zeros(SLOTS), -3.0, np.zeros((2, 2)), np.zeros(3))
    steps = [np.full(SLOTS, 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    places = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inner = places > 0
    tags = labels.astype(int)
    true_pairs = np.zeros((2, 2))
    np.add.at(true_pairs, (tags[np.flatnonzero(inner) - 1], tags[inner]), 1)
    for _ in range(rounds if len(words) else 0):  # gradient ascent with a step size per weight
        emission = tagger.weights[table].sum(axis=1) + tagger.bias
        marginals, pairs = chain_marginals(emission[words], sizes, tagger.moves)
        error = labels - marginals
        by_word = np.bincount(words, error, len(index))
        slope = np.bincount(table.ravel(), np.repeat(by_word, 4), SLOTS) - 0.1 * tagger.weights
        for k, (name, g) in enumerate((("weights", slope), ("bias", error.sum()), ("moves", true_pairs - pairs))):
            steps[k] = steps[k] + g * g
            setattr(tagger, name, getattr(tagger, name) + 0.5 * g / np.sqrt(steps[k]))
    tagger.known.clear()

    x = np.array([summary(m) for i in range(0, len(texts), 200) for m in tagger.tag(texts[i:i + 200])]).reshape(-1, 3)
    for _ in range(25):  # Newton steps, held back by a small penalty
        p = _logistic(x @ tagger.curve)
        slope = x.T @ (shares * (toxic - p)) - 0.05 * tagger.curve
        bend = (x * (shares * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3)
        tagger.curve = tagger.curve + np.linalg.solve(bend, slope)
    return tagger


def chance(bad: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Bound on the probability that of ``bad + good`` documents so many are toxic, if a ``share`` of all is."""
    total = np.maximum(bad + good, 1)
    part = bad / total
    with np.errstate(divide="ignore", invalid="ignore"):
        far = np.where(bad > 0, bad * np.log(part / share), 0) + np.where(good > 0, good * np.log((1 - part) / (1 - share)), 0)
    return np.where(part > share, np.exp(-far), 1.0)


def _copy_key(words: list[str]) -> int:
    """Alike for most near copies: the smallest hash among runs of five words."""
    return min(zlib.crc32(" ".join(words[i:i + 5]).encode("utf-8", "surrogatepass"))
               for i in range(max(1, len(words) - 4)))


def held_out(key: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic", max_per_class: int = 1000) -> DataFrame:
    """Score every row of ``docs``; ``labels`` holds 0 or 1 under ``label_col`` for some ids.

    Returns ``id, score, spans``: the probability that the document is toxic, and the offending
    runs of words as ``start, end, score`` in code points, end exclusive.

    * null and empty texts get the score of a text without toxic words, and no spans;
    * an id labelled twice counts as toxic if one label says so; null labels are left out;
    * without labels every score is 0.5; an empty table gives an empty result.

    The fit takes at most ``max_per_class`` labelled documents of each class, chosen by a hash of
    the id among those that are not ``held_out``.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col))).groupBy(
        F.col(id_col).alias("key")).agg(F.max(label_col).alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = (F.xxhash64("key"), "key")
    sample = known.where("toxic = 1").orderBy(*order).limit(max_per_class).unionByName(
        known.where("toxic = 0").orderBy(*order).limit(max_per_class))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # At most 2 * max_per_class ids, so the broadcast is bounded.
    found = rows.join(F.broadcast(sample), F.col("id") == F.col("key")).select("id", "text", "toxic").toArrow()
    found = found.sort_by([("id", "ascending"), ("text", "ascending")])
    toxic = found["toxic"].to_numpy().astype(int)
    shares = np.array([totals.get(k, 0) / max(1, min(totals.get(k, 0), max_per_class)) for k in (0, 1)])[toxic]
    tagger = fit(found["text"].to_pylist(), toxic, shares / max(1e-9, shares.mean() if len(shares) else 1))
    model = docs.sparkSession.sparkContext.broadcast((tagger.weights.astype("f4"), tagger.bias, tagger.moves, tagger.curve))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tagger(*model.value)
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part["text"].to_pylist()
                tags = own.tag(texts)
                yield pa.RecordBatch.from_arrays([
                    part["id"], pa.array([own.document_score(m) for m in tags], pa.float64()),
                    pa.array([spans(x, m) for x, m in zip(texts, tags)], span)], ["id", "score", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, spans array<struct<start:int,end:int,score:double>>")


def spans(text: str, marginals: np.ndarray, least: float = 0.5) -> list[dict]:
    """Runs of words that are toxic with a probability of ``least`` or more."""
    hits = np.flatnonzero(marginals >= least)
    if not len(hits):
        return []
    places = _places(text)
    return [{"start": places[run[0]][0], "end": places[run[-1]][1], "score": float(marginals[run].max())}
            for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)]


def _places(text: str) -> list[tuple[int, int]]:
    """Where each word of ``text.split()`` stands."""
    places, at = [], 0
    for word in text.split():
        at = text.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    return places
