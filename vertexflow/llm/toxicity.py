"""Toxicity by partly supervised voting: many noisy voters, a generative label model, a linear classifier.

1. Term mining. Whole words and word beginnings that labelled toxic documents use far
   more often than others are collected from a bounded sample of labelled rows. Where an
   insult begins like harmless words, only its recurring within a text tells, so a term can
   also be mined as one that has to recur.
2. Voting. One pass over all texts notes which mined and listed terms each contains.
   Every group of terms is a voter, and so are patterns such as shouting. A vote
   pattern is a bit mask, and the corpus is summed up by how often each occurs.
3. Label model. Expectation maximisation estimates how often each voter fires on toxic
   and on other text, mostly from the labelled rows, whose class is fixed; the counts of
   the whole corpus weigh a tenth of them. Voters that depend on each other are tied in
   a tree, so agreement between near-equal voters counts once.
4. Classifier. A sparse logistic regression over single terms learns the label
   model's posterior; it scores every document by the terms found in step 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vertexflow.llm import words
from vertexflow.llm.linear import softmax, train_ftrl
from vertexflow.llm.samples import bounded_sample
from vertexflow.llm.tables import stored, use_small_batches

# Common English words for insulting a person, for showing contempt, and mild swear words.
INSULTS = "bastard bigot clown coward creep dimwit fool freak idiot imbecile jerk loser lowlife moron parasite pervert pig scum scumbag sucker vermin weirdo".split()
CONTEMPT = "braindead brainless clueless despicable disgusting dumb filthy garbage hideous loathsome pathetic repulsive revolting stupid trash useless vile worthless".split()
SWEARING = "arse arsehole asshole bitch bloody bollocks bullshit crap damn dickhead fuck fucker fucking piss shit shitty slut whore".split()
LISTS = [INSULTS, CONTEMPT, SWEARING]

PREFIXES = (3, 4, 5, 6, 7, 8)
_KINDS = 1 + len(PREFIXES)
#: Voters: one per kind of mined term, one for those that have to recur, one per list, shouting and runs of exclamation marks.
_RECURRING = _KINDS
_LIST_VOTER = _RECURRING + 1
_SHOUTING = _LIST_VOTER + len(LISTS)
_VOTERS = _SHOUTING + 2
_FILTER = np.uint64(64 - 22)
#: A term recurs in a text if it comes more than once and at least once in so many words.
_WORDS_PER_RECURRENCE = 100
#: All vote patterns of the corpus together weigh this much of the labelled rows, so that
#: frequent patterns of harmless text cannot take over the class of the toxic ones.
_UNLABELLED = 0.1


def _letters_only() -> np.ndarray:
    """Byte codes under which everything but letters separates words."""
    codes = words.byte_codes()
    codes[[b for b in range(128) if not chr(b).isalpha()]] = 0
    return codes


_LETTERS = _letters_only()
_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_MARKS = np.arange(256) == ord("!")


def _text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, rows, row, term, kind)``: the words and word beginnings of some texts."""
    for first, data, ends, _ in words.batches_of_bytes(texts, _LETTERS):
        hashes, starts = words.hash_words(data, np.r_[0, ends[:-1]], _LETTERS)
        row = np.searchsorted(ends, starts, "right")
        found = [(row, hashes, np.zeros(len(row), np.int8))]
        padded = np.append(_LETTERS[data], np.zeros(max(PREFIXES), np.uint64))
        sums, whole = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
        with np.errstate(over="ignore"):
            for k in range(max(PREFIXES)):
                code = padded[starts + k]
                whole &= code != 0
                sums += code * words.base_powers(k + 1)[k]
                if k + 1 in PREFIXES:
                    kind = 1 + PREFIXES.index(k + 1)
                    found.append(
                        (row[whole], words.mix(sums[whole] + np.uint64(kind)), np.full(whole.sum(), kind, np.int8))
                    )
        yield first, len(ends), *(np.concatenate(x) for x in zip(*found, strict=True))


def _recurs(times: np.ndarray, text_words: np.ndarray) -> np.ndarray:
    return (times > 1) & (times * _WORDS_PER_RECURRENCE >= text_words)


def _mined_terms(sample: DataFrame, most: int, least_documents: int) -> list[tuple[int, int]]:
    """Terms that mark toxic documents, with their kind or ``_RECURRING``: at most ``most``, the clearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, n, row, term, kind in _text_terms(batch.column(0)):
                text_words = np.bincount(row[kind == 0], minlength=n)
                order = np.lexsort((row, term))
                row, term, kind = row[order], term[order], kind[order]
                new = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (row[1:] != row[:-1])][: len(term)])
                times = np.diff(np.append(new, len(term)))
                row, term, kind = row[new], term[new], kind[new]
                again = _recurs(times, text_words[row])
                row, term = np.append(row, row[again]), np.append(term, term[again])
                kind = np.append(kind, np.full(again.sum(), _RECURRING, np.int8))
                begin = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (kind[1:] != kind[:-1])][: len(term)])
                if len(begin):
                    hit = toxic[first + row]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(term[begin].view(np.int64)),
                            pa.array(kind[begin]),
                            pa.array(np.add.reduceat(hit, begin).astype(np.int64)),
                            pa.array(np.diff(np.append(begin, len(term))).astype(np.int64)),
                        ],
                        names=["term", "kind", "toxic", "documents"],
                    )

    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return []
    base = totals[0] / totals[1]
    rows = (
        sample.select("text", F.col("toxic").cast("int")).mapInArrow(run, "term long, kind byte, toxic long, documents long")
        .groupBy("term", "kind").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
        # lower end of a rough confidence interval of the share of toxic documents among those with the term
        .withColumn("share", (F.col("toxic") + base) / (F.col("documents") + 1))
        .withColumn("low", F.col("share") - F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("documents") + 1)))
        .filter((F.col("toxic") >= least_documents) & (F.col("low") > 0.6))
        .orderBy(F.desc("toxic"), "term", "kind").limit(most).select("term", "kind").collect()
    )
    return [(r.term, r.kind) for r in rows]


class _Terms:
    """The terms to look for: sorted hashes, and per term the voter of its occurring and whether its recurring votes.

    A term has two features: its index if it occurs, and that plus the number of terms if it recurs.
    """

    def __init__(self, mined: list[tuple[int, int]]):
        voters = {t % (1 << 64): kind for t, kind in mined if kind != _RECURRING}
        recurring = {t % (1 << 64) for t, kind in mined if kind == _RECURRING}
        for k, listed in enumerate(LISTS):
            for word in listed:
                data = np.frombuffer(word.encode(), np.uint8)
                voters[int(words.hash_words(data, np.zeros(1, np.int64), _LETTERS)[0][0])] = _LIST_VOTER + k
        self.hashes = np.array(sorted(voters.keys() | recurring), np.uint64)
        self.voter = np.array([voters.get(h, -1) for h in self.hashes.tolist()])
        self.recurring = np.array([h in recurring for h in self.hashes.tolist()])
        self.features = 2 * len(self.hashes)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> _FILTER] = True

    def find(self, row: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Distinct rows and indices of the terms they contain, and how many times."""
        near = np.flatnonzero(self.maybe[term >> _FILTER])
        at = np.minimum(np.searchsorted(self.hashes, term[near]), len(self.hashes) - 1)
        hit = self.hashes[at] == term[near]
        both, times = np.unique(row[near][hit].astype(np.int64) * len(self.hashes) + at[hit], return_counts=True)
        return np.stack([both // len(self.hashes), both % len(self.hashes), times])

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, feature)`` of some texts, by row, and each text's votes as a bit mask."""
        data, offsets = words.text_bytes(texts)
        masks = np.zeros(len(texts), np.int64)
        for at in range(len(texts)):
            text = data[offsets[at] : offsets[at + 1]]
            if len(text):
                masks[at] |= int(_UPPER[text].sum() * 3 > len(text)) << _SHOUTING
                masks[at] |= int(_MARKS[text].sum() * 50 > len(text)) << (_SHOUTING + 1)
        found, text_words = [np.empty((3, 0), np.int64)], np.zeros(len(texts), np.int64)
        for first, n, row, term, kind in _text_terms(texts):
            text_words[first : first + n] += np.bincount(row[kind == 0], minlength=n)
            found.append(self.find(row, term) + [[first], [0], [0]])
        row, index, times = np.concatenate(found, axis=1)
        (row, index), same = np.unique(np.stack([row, index]), axis=1, return_inverse=True)  # a long text comes in several pieces
        again = _recurs(np.bincount(same.ravel(), times, len(row)), text_words[row]) & self.recurring[index]
        once = self.voter[index] >= 0
        np.bitwise_or.at(masks, row[once], np.int64(1) << self.voter[index[once]])
        masks[row[again]] |= 1 << _RECURRING
        row, feature = np.append(row[once], row[again]), np.append(index[once], index[again] + len(self.hashes))
        order = np.argsort(row, kind="stable")
        return row[order], feature[order], masks


class LabelModel:
    """Two hidden classes, each with a tree of dependent binary voters, fitted by expectation maximisation.

    Each voter depends on the class and on one other voter: the tree of greatest
    conditional mutual information, found anew in every round.
    """

    def __init__(self, masks: np.ndarray, counts: np.ndarray, known_masks: np.ndarray, known: np.ndarray, rounds: int = 30):
        votes = self._votes(np.append(masks, known_masks))
        share = _UNLABELLED * len(known) / max(counts.sum(), 1)
        weight = np.append(counts * share, np.ones(len(known)))  # unknown labels are NaN
        clamp = np.append(np.full(len(masks), np.nan), known)
        guess = (votes.sum(axis=1) > 1) * 0.8 + 0.1
        if np.isnan(known).all():  # without labels, two agreeing voters stand in for one
            clamp[len(masks) :] = guess[len(masks) :]
        toxic = np.where(np.isnan(clamp), guess, clamp)
        for _ in range(rounds):
            self._fit(votes, np.stack([weight * (1 - toxic), weight * toxic]))
            toxic = np.where(np.isnan(clamp), self._posterior(votes), clamp)

    @staticmethod
    def _votes(masks: np.ndarray) -> np.ndarray:
        return (masks[:, None] >> np.arange(_VOTERS)) & 1

    def _fit(self, votes: np.ndarray, weight: np.ndarray) -> None:
        total = weight.sum(axis=1)
        self.prior = (total + 1) / (total.sum() + 2)
        on = np.stack([np.where(v, votes, 1 - votes) for v in (0, 1)])  # value, row, voter
        # joint[y, a, b, i, j]: share of voter i = a and j = b in class y, smoothed
        joint = np.einsum("yr,ari,brj->yabij", weight, on, on, optimize=True) + 0.25
        joint /= total[:, None, None, None, None] + 1
        single = joint.sum(axis=2)[..., 0]
        ratio = joint / (single[:, :, None, :, None] * single[:, None, :, None, :])
        info = np.einsum("y,yabij,yabij->ij", self.prior, joint, np.log(ratio), optimize=True)
        np.fill_diagonal(info, -np.inf)
        self.parent, inside = np.full(_VOTERS, -1), [0]
        while len(inside) < _VOTERS:
            out = [j for j in range(_VOTERS) if j not in inside]
            i, j = np.unravel_index(info[np.ix_(inside, out)].argmax(), (len(inside), len(out)))
            self.parent[out[j]] = inside[i]
            inside.append(out[j])
        self.table = np.empty((_VOTERS, 2, 2, 2))  # voter, class, parent's vote, own vote
        for j, p in enumerate(self.parent):
            rows = np.stack([single[:, :, j]] * 2, axis=1) if p < 0 else joint[:, :, :, p, j]
            self.table[j] = rows / rows.sum(axis=2, keepdims=True)

    def _posterior(self, votes: np.ndarray) -> np.ndarray:
        log = np.tile(np.log(self.prior), (len(votes), 1))
        for j, p in enumerate(self.parent):
            above = votes[:, p] if p >= 0 else np.zeros(len(votes), int)
            log += np.log(self.table[j][:, above, votes[:, j]]).T
        return softmax(log)[:, 1]

    def posterior(self, masks: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is toxic."""
        return self._posterior(self._votes(masks))


class ToxicityModel:
    """Scores texts by the terms they contain and by shouting, with one weight each."""

    def __init__(self, terms: _Terms, weights: np.ndarray):
        self.terms = terms
        self.weights = weights  # of every term, shouting, exclamation marks, and the bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1 (toxic) per text; one without any term has the score of the bias alone."""
        row, index, votes = self.terms.evidence(texts)
        logit = np.bincount(row, self.weights[index], len(texts)) + self.weights[-1]
        logit += ((votes >> _SHOUTING) & 1) * self.weights[-3] + ((votes >> _SHOUTING + 1) & 1) * self.weights[-2]
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _vote_patterns(texts: DataFrame, terms: _Terms) -> tuple[np.ndarray, np.ndarray]:
    """Every vote pattern of the corpus and how many documents have it: at most 2 ** _VOTERS."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, n = np.unique(shared.value.evidence(batch.column(0))[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(masks), pa.array(n)], names=["votes", "n"])

    counts = texts.mapInArrow(run, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    return counts["votes"].to_numpy(np.int64), counts["n"].to_numpy(float)


def fit_toxicity(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 6000,
    most_terms: int = 4000,
    least_documents: int = 4,
) -> ToxicityModel:
    """Learn to score texts like those of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null) and holds only rows that may be
    learned from. At most about ``rows_per_class`` of either class are used, which also
    bounds what is broadcast to find their texts; vote patterns are counted over all of
    ``docs``. Null and empty texts contain no term. Without labels of both classes only
    the word lists and patterns count.
    """
    use_small_batches(spark)
    chosen = bounded_sample(labels.select("doc_id", "toxic").distinct(), "doc_id", "toxic", rows_per_class)
    texts = docs.select("doc_id", "text")
    sample = stored(spark, texts.join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    if sample.isEmpty():  # then some documents without labels are the examples
        some = bounded_sample(texts.withColumn("toxic", F.lit(0)), "doc_id", "toxic", rows_per_class)
        sample = stored(spark, some.withColumn("toxic", F.lit(None).cast("int")), "toxicity-sample")
    terms = _Terms(_mined_terms(sample.repartition(spark.sparkContext.defaultParallelism), most_terms, least_documents))

    patterns, counts = _vote_patterns(texts.select("text"), terms)
    known, masks, rows = _sample_evidence(sample, terms)
    model = LabelModel(patterns, counts, masks, known)
    shouts = np.stack([(masks >> _SHOUTING) & 1, (masks >> _SHOUTING + 1) & 1], axis=1)
    rows = [np.append(r, np.flatnonzero(s) + terms.features).astype(np.int64) for r, s in zip(rows, shouts, strict=True)]
    toxic = model.posterior(masks)
    weights = train_ftrl(
        [(r, np.full(len(r), 1.0)) for r in rows], np.stack([1 - toxic, toxic], axis=1), terms.features + 2
    )
    return ToxicityModel(terms, weights[:, 1] - weights[:, 0])


def _sample_evidence(sample: DataFrame, terms: _Terms) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Label, votes and terms of every sampled document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, index, masks = terms.evidence(batch.column(1))
            ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(masks), pa.ListArray.from_arrays(pa.array(ends), pa.array(index))],
                names=["toxic", "votes", "terms"],
            )

    found = sample.select(F.col("toxic").cast("int"), "text").mapInArrow(run, "toxic int, votes long, terms array<long>").toPandas()
    return found["toxic"].to_numpy(float), found["votes"].to_numpy(np.int64), [np.asarray(t, np.int64) for t in found["terms"]]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``, one row per row of ``docs`` (``doc_id``, ``text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
