"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words of the
examples, each weighted by how well it tells toxic and other ones apart. The examples lie in an inverted index
whose posting lists are cut into blocks with their highest weight: blocks that
cannot reach the nearest examples found so far are skipped, and the result is
exactly that of comparing with all. Neighbours vote with a weight that falls
with their distance, and the vote is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: Examples to a block of the index.
BLOCK = 512
#: A term that more than one example in so many has is kept as a whole column.
COMMON = 16
NEIGHBOURS = 15
#: Texts whose common terms are compared with all examples in one matrix product.
TOGETHER = 50

_NOT_IN_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Words without ASCII signs, A-Z in lower case."""
    return (text or "").encode().translate(_NOT_IN_WORDS).lower().split()


class BlockMaxIndex:
    """Exact nearest neighbours among sparse vectors of length one (or zero).

    Terms that more than one row in `COMMON` has are kept as whole columns,
    which are summed for all rows at once; the blocks hold the other terms.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int, n_terms: int):
        common = np.bincount(terms, minlength=n_terms) > n_rows / COMMON
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.columns = np.zeros((common.sum(), n_rows))
        whole = common[terms]
        self.columns[self.column[terms[whole]], rows[whole]] = weights[whole]
        rows, terms, weights = rows[~whole], terms[~whole], weights[~whole]
        order = np.lexsort((rows, terms))
        self.rows, terms, self.weights = rows[order], terms[order], weights[order]
        self.n_rows, self.n_blocks = n_rows, -(-n_rows // BLOCK)
        block = self.rows // BLOCK
        self.first = np.flatnonzero(np.append(True, (np.diff(terms) != 0) | (np.diff(block) != 0))[: len(terms)])
        self.last = np.append(self.first[1:], len(terms))
        self.block = block[self.first]
        self.top = np.maximum.reduceat(self.weights, self.first) if len(terms) else self.weights
        self.term_at = np.searchsorted(terms[self.first], np.arange(n_terms + 1))

    @staticmethod
    def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """All numbers from each `first` up to its `last`."""
        sizes = last - first
        return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def nearest_of_each(self, vectors: Iterable[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each (terms, weights): the `k` rows with the highest cosine above zero, and their cosines; of equal ones, the first rows."""
        for some in batched(vectors, TOGETHER):
            shared = np.zeros((len(some), len(self.columns)))
            for own, (terms, weights) in zip(shared, some):
                column = self.column[terms]
                own[column[column >= 0]] = weights[column >= 0]
            for (terms, weights), cosines in zip(some, shared @ self.columns):
                yield self._nearest(terms, weights, cosines, k)

    def _nearest(self, terms: np.ndarray, weights: np.ndarray, cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """`cosines` has what the common terms add to them."""
        first, last = self.term_at[terms], self.term_at[terms + 1]
        lists, weight = self._ranges(first, last), np.repeat(weights, last - first)
        bound = np.bincount(self.block[lists], self.top[lists] * weight, self.n_blocks)
        if self.n_rows:
            bound = bound + np.maximum.reduceat(cosines, np.arange(0, self.n_rows, BLOCK))
        best = np.argsort(-bound, kind="stable")
        reach = 0.0
        for chosen in (best[:2], best[2:]):  # the most promising blocks set the bar for the rest
            due = np.zeros(self.n_blocks, bool)
            due[chosen] = (bound[chosen] > 0) & (bound[chosen] >= reach - 1e-9)
            own = due[self.block[lists]]
            first, last = self.first[lists[own]], self.last[lists[own]]
            at = self._ranges(first, last)
            cosines += np.bincount(self.rows[at], self.weights[at] * np.repeat(weight[own], last - first), self.n_rows)
            if self.n_rows > k:
                reach = np.partition(cosines, -k)[-k]
        rounded = np.round(cosines, 9)
        found = np.flatnonzero((cosines > 0) & (rounded >= (np.partition(rounded, -k)[-k] if self.n_rows > k else 0)))
        found = found[np.argsort(-rounded[found], kind="stable")][:k]
        return found, cosines[found]


@dataclass
class ToxicityModel:
    """Examples, their index, and what a vote of the neighbours is worth."""

    terms: dict[bytes, int]
    worth: np.ndarray
    ids: list
    labels: np.ndarray
    index: BlockMaxIndex
    steps: np.ndarray
    rates: np.ndarray

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        return weigh([i for w in terms_of(text) if (i := self.terms.get(w)) is not None], self.worth)

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic neighbours, each weighted by its closeness; -1 for a text that no example is near to."""
        return float(cosines**2 @ self.labels[found] / (cosines**2).sum()) if len(found) else -1.0

    def calibrated(self, vote: float) -> float:
        return float(self.rates[np.searchsorted(self.steps, vote, side="right") - 1])


def weigh(found: list[int] | np.ndarray, worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms and their weights, (1 + log frequency) x worth, scaled to length one."""
    terms, counts = np.unique(np.array(found, np.int64), return_counts=True)
    weights = (1 + np.log(counts)) * worth[terms]
    return terms, weights / max(np.sqrt((weights**2).sum()), 1e-12)


def monotone_rates(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: lower ends of steps of the vote, and the share of toxic examples on each, never falling."""
    starts, hits = np.unique(votes, return_inverse=True)
    pools: list[list[float]] = []
    for start, n, toxic in zip(starts, np.bincount(hits), np.bincount(hits, labels)):
        pools.append([start, n, toxic])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            _, n, toxic = pools.pop()
            pools[-1][1] += n
            pools[-1][2] += toxic
    steps = np.array([p[0] for p in pools])
    steps[0] = -np.inf
    return steps, np.array([(p[2] + 0.5) / (p[1] + 1) for p in pools])


def document_counts(docs: DataFrame, terms: list[bytes], text_col: str) -> tuple[int, np.ndarray]:
    """The number of all documents, and of those with each term."""
    number = {t: i for i, t in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_term = np.zeros(len(number) + 1, np.int64)
        for batch in batches:
            with_term[-1] += batch.num_rows
            for text in batch.column(0):
                with_term[[number[t] for t in number.keys() & set(terms_of(text.as_py()))]] += 1
        seen = np.flatnonzero(with_term)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(with_term[seen])], ["term", "docs"])

    totals = np.zeros(len(terms) + 1, np.int64)
    found = docs.select(text_col).mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    totals[found["term"].to_numpy()] = found["docs"].to_numpy()
    return int(totals[-1]), totals[:-1]


def tell_apart(examples: list[np.ndarray], toxic: np.ndarray, n_terms: int) -> np.ndarray:
    """How far each term's shares of toxic and of other examples differ, in standard errors.

    An example counts for a term only where the term has neighbours that no
    earlier example had around it, so copies of a text count once. A term that
    several examples have in one and the same passage only gets 0: it would
    fill the nearest examples with copies of a single text.
    """
    if not n_terms:
        return np.zeros(0)
    sizes = [len(words) for words in examples]
    example = np.repeat(np.arange(len(examples)), sizes)
    gap = np.array([-1], np.int32)
    padded = np.concatenate([gap, *(part for words in examples for part in (words, gap))])
    at = np.arange(len(example)) + example + 1
    term, before, after = padded[at], padded[at - 1], padded[at + 1]
    order = np.lexsort((example, after, before, term))
    passages = np.stack((term, before, after))[:, order]
    new = order[np.append(True, (passages[:, 1:] != passages[:, :-1]).any(axis=0))]
    pairs = lambda of: np.divmod(np.unique(term[of].astype(np.int64) * len(examples) + example[of]), len(examples))
    holders = np.bincount(pairs(slice(None))[0], minlength=n_terms)
    counted, by = pairs(new)
    texts, in_toxic = np.bincount(counted, minlength=n_terms), np.bincount(counted, toxic[by], n_terms)
    n_toxic, n_other = toxic.sum() + 1, len(toxic) - toxic.sum() + 1
    share = (texts + 1) / (n_toxic + n_other)
    z = np.abs(in_toxic / n_toxic - (texts - in_toxic) / n_other) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other) + 1e-12)
    return np.where((np.bincount(term[new], minlength=n_terms) == 1) & (holders > 1), 0, z)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_examples: int = 6000,
) -> ToxicityModel:
    """Choose examples, weigh their words, and calibrate the vote.

    The examples are at most `max_examples` labelled texts, the same at every
    run; the bound keeps the index below about 100 MB on every worker. A word
    is worth its IDF, counted over all documents, times `tell_apart`. Each
    example's own vote, taken from the others, sets what a vote is worth. Null
    ids and labels are ignored; without labels every text scores 0.5.
    """
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label"))
    known = known.where("__id is not null and __label is not null").dropDuplicates(["__id"]).orderBy(F.xxhash64("__id"), "__id").limit(max_examples)
    found = docs.join(F.broadcast(known), docs[id_col] == known["__id"]).select("__id", "__label", F.col(text_col).alias("__text"))
    number: dict[bytes, int] = {}
    numbered = lambda text: np.array([number.setdefault(w, len(number)) for w in terms_of(text)], np.int32)
    examples = sorted(((r["__id"], r["__label"] == 1, numbered(r["__text"])) for r in found.toLocalIterator()), key=lambda e: e[:2])
    labelled = np.array([toxic for _, toxic, _ in examples], float)
    apart = tell_apart([words for _, _, words in examples], labelled, len(number))
    terms = sorted(t for t, i in number.items() if apart[i] > 0)
    kept = np.array([number[t] for t in terms], np.int64)
    place = np.full(len(number), -1)
    place[kept] = np.arange(len(kept))
    number = {t: i for i, t in enumerate(terms)}
    total, with_term = document_counts(docs, terms, text_col)
    worth = (np.log((total + 1) / (with_term + 1)) + 1) * apart[kept]
    vectors = [weigh(own[own >= 0], worth) for own in (place[words] for _, _, words in examples)]
    rows = np.repeat(np.arange(len(examples)), [len(t) for t, _ in vectors])
    flat = [np.concatenate([*(v[part] for v in vectors), np.zeros(0, kind)]) for part, kind in enumerate((np.int64, float))]
    index = BlockMaxIndex(rows, *flat, len(examples), len(terms))
    model = ToxicityModel(number, worth, [e[0] for e in examples], labelled, index, np.array([-np.inf]), np.array([0.5]))
    votes = []
    for i, (near, cosines) in enumerate(index.nearest_of_each(vectors, NEIGHBOURS + 1)):
        votes.append(model.vote(near[near != i], cosines[near != i]))
    if votes:
        model.steps, model.rates = monotone_rates(np.array(votes), labelled)
    return model


def toxicity(text: Column, model: ToxicityModel, evidence: int = 3) -> Column:
    """struct: the `score` (0 to 1) of each text and its nearest examples with cosine and label.

    Null and empty texts, like any text that shares no term with an example,
    score the rate of toxic examples among such texts, without evidence.
    """
    id_type = pa.array(model.ids).type if model.ids else pa.int64()

    @F.arrow_udf(f"struct<score: double, evidence: array<struct<id: {from_arrow_type(id_type).simpleString()}, cosine: double, toxic: int>>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, near, ends = [], [], [0]
        for found, cosines in model.index.nearest_of_each((model.vector(text.as_py()) for text in texts), NEIGHBOURS):
            scores.append(model.calibrated(model.vote(found, cosines)))
            near += [(model.ids[i], c, int(model.labels[i])) for i, c in zip(found[:evidence].tolist(), cosines.tolist())]
            ends.append(len(near))
        ids, cosines, labels = zip(*near) if near else ((), (), ())
        examples = pa.StructArray.from_arrays(
            [pa.array(ids, id_type), pa.array(cosines, pa.float64()), pa.array(labels, pa.int32())], ["id", "cosine", "toxic"]
        )
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), examples)
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), lists], ["score", "evidence"])

    return score(text)
