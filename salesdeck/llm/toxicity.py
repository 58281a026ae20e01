"""Toxicity scores by weak supervision.

Many voters look at every text: lists of abusive words, patterns, and lists of words
and word beginnings that labelled documents teach.  None is reliable alone.  A label
model (``votes``) weighs them by how they agree over all documents, and a linear
classifier learns from the labels it infers, so that it also knows abusive words that
are on no list.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.llm.common import read_table, settled
from salesdeck.llm.votes import NO, NOTHING, YES, LabelModel, fit_label_model

SAMPLE_DOCS = 12_000  # documents that the word lists and the classifier are learned from
MAX_TERMS = 20_000  # that the classifier knows
STARTS = (3, 4, 5, 6, 7)  # letters of the word beginnings that count as terms
CACHED_WORDS = 1_000_000

#: Words that insult a person, in English, German, French and Spanish.
INSULTS = """
    idiot idiots moron morons loser losers clown clowns scum trash jerk jerks fool fools bastard bastards pig pigs creep
    idioten trottel depp deppen abschaum versager schwein schweine arschloch miststück blödmann
    crétin crétins abruti abrutis connard connards ordure ordures raclure salaud salauds imbécile imbéciles
    idiota idiotas imbécil imbéciles cabrón cabrones escoria basura payaso payasos cretino cretinos
""".split()
#: Words that show contempt.
CONTEMPT = """
    stupid pathetic worthless disgusting dumb useless ugly repulsive filthy vile
    dumm erbärmlich wertlos widerlich ekelhaft nutzlos hässlich
    stupide pathétique minable dégoûtant répugnant nul inutile
    estúpido estúpida patético patética asqueroso asquerosa inútil repugnante
""".split()
#: Words that address somebody.
ADDRESS = set("you your you're u du dich dir ihr euch tu toi te vous tú te eres usted ustedes".split())
#: Signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!*", "oleastasii")

_WORD = re.compile(r"[^\W\d_]+")
_SHOUTED = re.compile(r"[^\W\d_a-z]{3,}!!")
_SIGN = re.compile(r"[0-9@$!*][a-z]")  # without one, no word is disguised
_DISGUISED = re.compile(r"\b[a-z]+[0-9@$!*][a-z0-9@$!*]*[a-z]\b")


def word_terms(word: str) -> list[str]:
    """The word and its beginnings, which end in a hyphen."""
    return [word, *(word[:n] + "-" for n in STARTS if len(word) > n)]


@dataclass(frozen=True)
class Voter:
    """Says whether a text has more hits than clean texts have: yes if that many are
    e times likelier in toxic ones, no if they are less likely, else nothing."""

    clean: float = 0.0002  # hits a word in clean texts
    toxic: float = 0.01  # and in toxic ones

    def vote(self, hits: int, words: int) -> str:
        odds = hits * np.log(self.toxic / self.clean) - words * (self.toxic - self.clean)
        return YES if odds > 1 else NO if odds < 0 else NOTHING


class WordCache(dict):
    """What ``find`` gives for each word, worked out once; it is emptied when full."""

    def __init__(self, find: Callable[[str], float]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = self.find(word)
        return found

    def __reduce__(self) -> tuple:
        return WordCache, (self.find,)


class Voters:
    """Five fixed voters, and one for each list of learned terms."""

    def __init__(self, learned: list[tuple[Voter, set[str]]]) -> None:
        self.lists = [set(INSULTS), set(CONTEMPT), *(terms for _, terms in learned)]
        self.voters = [Voter()] * 5 + [voter for voter, _ in learned]
        self.known = WordCache(self._lists_with)

    def _lists_with(self, word: str) -> int:
        """A bit for each list that has a term of ``word``."""
        terms = word_terms(word)
        return sum(1 << i for i, own in enumerate(self.lists) if not own.isdisjoint(terms))

    def votes(self, text: str | None) -> str:
        text = text or ""
        lower = text.lower()
        words = _WORD.findall(lower)
        found = [(at, lists) for at, lists in enumerate(map(self.known.__getitem__, words)) if lists]
        hits = [sum(lists >> i & 1 for _, lists in found) for i in range(len(self.lists))]
        patterns = [
            sum(lists & 3 > 0 and not ADDRESS.isdisjoint(words[max(0, at - 3):at]) for at, lists in found),
            len(_SHOUTED.findall(text)) if "!!" in text else 0,
            sum(self.known[w.translate(DISGUISE)] & 3 > 0 for w in _DISGUISED.findall(lower)) if _SIGN.search(lower) else 0]
        return "".join(voter.vote(n, len(words)) for voter, n in zip(self.voters, hits[:2] + patterns + hits[2:]))


def _voted(batches: Iterator[pa.RecordBatch], voters: Voters) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([voters.votes(t.as_py()) for t in batch.column(1)], pa.string())],
                                         ["_id", "_votes"])


def _term_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term, how many texts have it and what share of their words, as sums
    over all texts and weighted by ``_yes``."""
    sums = defaultdict(lambda: np.zeros(4))
    for batch in batches:
        for text, yes in zip(*(c.to_pylist() for c in batch.columns)):
            words = _WORD.findall((text or "").lower())
            counts = Counter()
            for word, n in Counter(words).items():
                for term in word_terms(word):
                    counts[term] += n
            for term, n in counts.items():
                share = n / len(words)
                sums[term] += (1, yes, share, share * yes)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), *(pa.array(np.array(list(sums.values())).reshape(-1, 4)[:, i]) for i in range(4))],
                                     ["term", "docs", "toxic_docs", "share", "toxic_share"])


def telling_terms(texts: DataFrame, least: float = 10.0) -> list[tuple[str, float, float]]:
    """(term, share of the words of clean texts, share in toxic ones) for the terms
    whose texts are toxic more or less often than chance explains: a chi-squared
    statistic of ``least`` at least.  ``texts`` has _text and _yes, its probability."""
    sums = texts.select("_text", "_yes").mapInArrow(_term_shares, "term string, docs double, toxic_docs double, share double, toxic_share double")
    terms = sums.groupBy("term").agg(*(F.sum(c).alias(c) for c in sums.columns[1:])).where("docs >= 3")
    count, toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("_yes"), F.lit(0.0))).first()
    chance = F.col("docs") * (toxic / max(count, 1))
    spread = F.greatest(chance * (1 - toxic / max(count, 1)) * (1 - F.col("docs") / max(count, 1)), F.lit(1e-9))
    found = terms.withColumn("surprise", (F.col("toxic_docs") - chance) ** 2 / spread).where(F.col("surprise") >= least)
    return [(r["term"], (r["share"] - r["toxic_share"]) / max(count - toxic, 1), r["toxic_share"] / max(toxic, 1))
            for r in found.orderBy(F.desc("surprise"), "term").limit(MAX_TERMS).collect()]


def learned_lists(terms: list[tuple[str, float, float]]) -> list[tuple[Voter, set[str]]]:
    """Voters of the terms that toxic texts have five times as often: two lists of
    words, and one of word beginnings for each of three lengths."""
    lists = defaultdict(dict)
    for term, clean, toxic in terms:
        if toxic > 5 * clean:
            kind = len(term) if term.endswith("-") else sum(term.encode()) % 2
            lists[kind][term] = (clean, toxic)
    voters = []
    for kind in (k for k in (0, 1, *(n + 1 for n in STARTS[1:4])) if k in lists):
        clean, toxic = np.array([*lists[kind].values(), (1e-5, 1e-4)]).sum(axis=0)
        voters.append((Voter(clean, toxic), set(lists[kind])))
    return voters


class ToxicityModel:
    """A linear classifier on how often each term occurs, for texts of any length."""

    def __init__(self, weights: dict[str, float], offset: float, slope: float) -> None:
        self.weights, self.offset, self.slope = weights, offset, slope
        self.known = WordCache(self._weight)

    def _weight(self, word: str) -> float:
        return sum(self.weights.get(term, 0.0) for term in word_terms(word))

    def score(self, text: str | None) -> float:
        words = _WORD.findall((text or "").lower())
        root = max(1, len(words)) ** 0.5
        margin = sum(map(self.known.__getitem__, words)) / root + self.offset + self.slope * root
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _descend(loss, point: np.ndarray, steps: int = 200, memory: int = 8) -> np.ndarray:
    """The minimum of a convex function that returns its value and slope (L-BFGS)."""
    value, slope = loss(point)
    moves = []
    for _ in range(steps):
        way, used = slope.copy(), []
        for step, change in reversed(moves):
            used.append((step @ way) / (step @ change))
            way -= used[-1] * change
        way *= (moves[-1][0] @ moves[-1][1]) / (moves[-1][1] @ moves[-1][1]) if moves else 1 / max(1.0, np.linalg.norm(slope))
        for step, change in moves:
            way += (used.pop() - (change @ way) / (step @ change)) * step
        length = 1.0
        while (new := loss(point - length * way))[0] > value - 1e-4 * length * (slope @ way) and length > 1e-9:
            length /= 2
        step, change, gain = -length * way, new[1] - slope, value - new[0]
        if step @ change > 1e-12:
            moves = [*moves[1 - memory:], (step, change)]
        point, (value, slope) = point + step, new
        if gain < 1e-7 * abs(value):
            break
    return point


def fit_classifier(terms: list[str], texts: list[tuple[list[int], list[float], float, float]], penalty: float = 0.03) -> ToxicityModel:
    """Logistic regression on texts, each given as the numbers of its terms, their
    values, the root of its length and its probability of being toxic.  Without any
    text, all scores are low."""
    if not texts:
        return ToxicityModel({}, -4.0, 0.0)
    sizes = [len(numbers) for numbers, *_ in texts]
    row, term = np.repeat(np.arange(len(texts)), sizes), np.concatenate([n for n, *_ in texts]).astype(int)
    value = np.concatenate([v for _, v, *_ in texts]).astype(float)
    root, yes = np.array([r for *_, r, _ in texts]) / 10, np.array([p for *_, p in texts])

    def loss(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (offset, slope) = point[:-2], point[-2:]
        margin = np.bincount(row, value * weights[term], len(texts)) + offset + slope * root
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - yes
        total = np.logaddexp(0, margin).sum() - margin @ yes + penalty / 2 * (point @ point)
        return total, np.concatenate([np.bincount(term, value * error[row], len(terms)), [error.sum(), error @ root]]) + penalty * point

    point = _descend(loss, np.zeros(len(terms) + 2))
    return ToxicityModel(dict(zip(terms, point[:-2].tolist())), float(point[-2]), float(point[-1]) / 10)


def _described(batches: Iterator[pa.RecordBatch], numbers: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Each text's known terms by number, with their values, and the root of its length."""
    for batch in batches:
        rows = []
        for text in batch.column(0):
            words = _WORD.findall((text.as_py() or "").lower())
            root = max(1, len(words)) ** 0.5
            counts = Counter(numbers[t] for w in words for t in word_terms(w) if t in numbers)
            rows.append((list(counts), [n / root for n in counts.values()], root))
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([*(pa.array(c, kind) for c, kind in zip(columns, (pa.list_(pa.int32()), pa.list_(pa.float64()), pa.float64()))),
                                          batch.column(1)], ["_terms", "_values", "_root", "_yes"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   id_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """A model from the votes on all ``docs`` and the labels of some (1 toxic, 0 not).

    Word lists and classifier are learned from about ``sample_docs`` labelled documents,
    chosen by a hash of their id, or from any documents where no label is known.
    Documents with both labels count as unlabelled, null labels as none."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text"))
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("bigint").alias("_id")).agg(
        F.min(label_col).alias("_label"), F.max(label_col).alias("_other")).where("_id is not null and _label = _other").drop("_other")
    count = known.count()
    drawn = known if count else texts.where("_id is not null").select("_id", F.lit(None).cast("int").alias("_label")).distinct()
    share = min(1.0, sample_docs / max(1, count or drawn.count()))
    drawn = drawn.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = settled(texts.join(F.broadcast(drawn), "_id"))  # sample_docs bounds it
    voters = Voters(learned_lists(telling_terms(sample.where("_label is not null").withColumn("_yes", F.col("_label").cast("double")))))

    sign = F.coalesce(F.col("_label").cast("string"), F.lit(NOTHING))
    cast = texts.mapInArrow(lambda batches: _voted(batches, voters), "_id bigint, _votes string")
    # three signs a voter bound the number of different votes
    votes = cast.join(known, "_id", "left").groupBy(F.concat("_votes", sign).alias("_votes")).count().collect()
    if not votes:
        return fit_classifier([], [])
    model = fit_label_model([r["_votes"] for r in votes], np.array([r["count"] for r in votes], float))

    judged = settled(sample.select("_text", sign).mapInArrow(
        lambda batches: _judged(batches, voters, model), "_text string, _yes double"))
    terms = [term for term, *_ in telling_terms(judged)]
    numbers = {term: i for i, term in enumerate(terms)}
    described = judged.mapInArrow(lambda batches: _described(batches, numbers), "_terms array<int>, _values array<double>, _root double, _yes double")
    return fit_classifier(terms, [tuple(r) for r in described.collect()])


def _judged(batches: Iterator[pa.RecordBatch], voters: Voters, model: LabelModel) -> Iterator[pa.RecordBatch]:
    """Each text with its inferred label, from the votes and the sign of the known one."""
    for batch in filter(len, batches):
        votes = [voters.votes(text) + sign for text, sign in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(votes), pa.float64())], ["_text", "_yes"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """One row per document: ``id_col``, score, predicted.

    score (0 to 1) is the probability that the text is toxic, predicted is 1 from
    ``threshold`` on.  Null and empty texts are scored like texts without a known
    word; repeated rows are scored alike."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # MAX_TERMS bounds it

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([sent.value.score(t.as_py()) for t in batch.column(1)], pa.float64())],
                                             ["_id", "score"])

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(scored, "_id bigint, score double").select(
        F.col("_id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def _fold() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    model = learn_toxicity(docs, read_table(spark, folder, "labels").where(_fold() != 0))
    return score_toxicity(docs, model).select("doc_id", (_fold() == 0).alias("held_out"), "score", "predicted")
