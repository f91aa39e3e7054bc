"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

One weight per word is shared by all grades; each grade has its own threshold, in ascending
order: P(grade > k) = sigmoid(score - threshold k).  A text's expected severity is the sum of
these probabilities.  The model is fitted with numpy on a bounded sample of labelled texts;
scoring reads every whole text in Arrow batches.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")

# Labelled texts used for fitting, per label.
SAMPLE_PER_LABEL = 2000
# Words in fewer sampled texts than this get no weight.
LEAST_TEXTS = 5
BEGINNING = 4
GRADES = 4


def features(text: str | None) -> Iterator[str]:
    """Every word of ``text`` and, marked with ``-``, the beginning of every longer word.

    Beginnings catch the inflected and compounded forms of a word.
    """
    for word in WORD.findall((text or "").lower()):
        yield word
        if len(word) > BEGINNING:
            yield word[:BEGINNING] + "-"


@dataclass(frozen=True)
class WordTable:
    """How often each text uses each feature, as one entry (row, column, count) per pair that occurs."""

    words: list[str]
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[str | None]) -> WordTable:
        places: dict[str, int] = {}
        columns, counts, sizes = [], [], []
        for text in texts:
            found = np.array([places.setdefault(word, len(places)) for word in features(text)], np.int32)
            column, count = np.unique(found, return_counts=True)
            columns.append(column)
            counts.append(count.astype(np.int32))
            sizes.append(len(column))
        joined = [np.concatenate(parts) if parts else np.zeros(0, np.int32) for parts in (columns, counts)]
        return cls(list(places), np.repeat(np.arange(len(sizes)), sizes), *joined)


def strength(count: int) -> float:
    """Value of a word that occurs ``count`` times in a text."""
    return 1.0 + math.log(count)


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and ascending thresholds; ``thresholds[k]`` separates grade k from k + 1."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def score(self, text: str | None) -> float:
        known = Counter(filter(self.weights.__contains__, features(text)))
        return sum(self.weights[word] * strength(n) for word, n in sorted(known.items()))

    def exceeds(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and threshold."""
        return _sigmoid(np.asarray(scores, float)[:, None] - np.array(self.thresholds))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def severity_grades(table: WordTable, toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grades 0 to ``grades`` - 1 from yes/no labels: 0 for clean texts, the others by equal shares.

    Toxic texts are ordered by how often they use telling words, which are ten times as
    common among toxic texts as among clean ones.
    """
    entry_toxic = toxic[table.rows]
    inside, outside = (np.bincount(table.columns[entry_toxic == bad], minlength=len(table.words)) for bad in (True, False))
    shares = inside / max(1, toxic.sum()), (outside + 1) / max(1, (~toxic).sum())
    telling = (inside >= LEAST_TEXTS) & (shares[0] > 10 * shares[1])
    uses = np.bincount(table.rows, table.counts * telling[table.columns], minlength=len(toxic))
    result = np.zeros(len(toxic), int)
    if toxic.any():
        cuts = np.quantile(uses[toxic], np.arange(1, grades - 1) / (grades - 1))
        result[toxic] = 1 + np.searchsorted(cuts, uses[toxic], side="left")
    return result


def fit(table: WordTable, grades: np.ndarray, steps: int = 300, penalty: float = 1e-3,
        rate: float = 0.1) -> SeverityModel:
    """Maximum-likelihood weights and thresholds by Adam, with an L1 penalty on the weights.

    The penalty leaves most words without any weight, so chance words don't add up in long texts.
    Grades that no text has are kept apart by the order of the thresholds.  Without texts or
    with a single grade nothing can be learned: the model then gives all texts severity 0.
    """
    top = int(grades.max(initial=0))
    frequent = np.flatnonzero(np.bincount(table.columns, minlength=len(table.words)) >= LEAST_TEXTS)
    if not len(frequent) or len(np.unique(grades)) < 2:
        return SeverityModel({}, (50.0,))
    place = np.full(len(table.words), -1)
    place[frequent] = np.arange(len(frequent))
    used = place[table.columns] >= 0
    rows, columns = table.rows[used], place[table.columns[used]]
    values = 1.0 + np.log(table.counts[used])
    vocabulary = [table.words[column] for column in frequent]

    # Equal weight to clean and toxic texts, whatever their shares in the sample.
    share = np.bincount((grades > 0).astype(int), minlength=2)
    weight = (0.5 / share)[(grades > 0).astype(int)]
    params = np.zeros(len(vocabulary) + top)
    params[len(vocabulary)] = 1.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        beta, gaps = params[:len(vocabulary)], params[len(vocabulary):]
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        score = np.bincount(rows, values * beta[columns], minlength=len(grades))
        # P(grade = g) = S(g - 1) - S(g), with S(-1) = 1 and S(top) = 0.
        over = np.hstack([np.ones((len(grades), 1)), _sigmoid(score[:, None] - thresholds), np.zeros((len(grades), 1))])
        at = np.arange(len(grades))
        chance = np.maximum(over[at, grades] - over[at, grades + 1], 1e-12)
        slope = over * (1 - over)
        by_lower, by_upper = slope[at, grades] / chance, slope[at, grades + 1] / chance
        by_score = weight * (by_lower - by_upper)
        by_threshold = np.zeros((len(grades), top + 2))
        by_threshold[at, grades] -= weight * by_lower
        by_threshold[at, grades + 1] += weight * by_upper
        tail = by_threshold[:, 1:-1].sum(0)[::-1].cumsum()[::-1]
        gradient = np.concatenate([
            np.bincount(columns, values * by_score[rows], minlength=len(vocabulary)),
            tail[:1], tail[1:] * np.exp(gaps[1:])])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        pace = rate / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-3)
        params = params + pace * first / (1 - 0.9 ** step)
        beta, cut = params[:len(vocabulary)], penalty * pace[:len(vocabulary)]
        params[:len(vocabulary)] = np.sign(beta) * np.maximum(np.abs(beta) - cut, 0)
    beta, gaps = params[:len(vocabulary)], params[len(vocabulary):]
    thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
    return SeverityModel({word: value for word, value in zip(vocabulary, beta.tolist(), strict=True) if value},
                         tuple(thresholds.tolist()))


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> SeverityModel:
    """Fit on at most ``per_label`` toxic and as many clean labelled texts, chosen by hash of the id.

    Rows without a label or an id, and empty texts, aren't used.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    order = F.xxhash64("doc_id", F.lit("sample"))
    chosen = None
    for toxic in (0, 1):
        part = marked.where(F.col("toxic") == toxic).orderBy(order, "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (documents.where(F.octet_length("text") > 0).select("doc_id", "text")
            .join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").orderBy("doc_id", "text")
            .select("text", "toxic"))
    toxic: list[bool] = []

    def texts() -> Iterator[str]:
        for row in rows.toLocalIterator():
            toxic.append(row.toxic == 1)
            yield row.text

    table = WordTable.of(texts())
    return fit(table, severity_grades(table, np.array(toxic, bool)))


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Per row: doc_id, expected ``severity``, the most likely side of each threshold as ``grade``, ``toxic``.

    ``toxic`` is true where a grade above 0 is more likely than not.  Null and empty texts have
    no words and score as such; repeated rows stay repeated.
    """
    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            over = model.exceeds(np.array([model.score(text) for text in batch.column(1).to_pylist()]))
            grade = (over > 0.5).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(over.sum(1)), pa.array(grade, pa.int32()), pa.array(grade > 0)],
                ["doc_id", "severity", "grade", "toxic"])

    return documents.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, severity double, grade int, toxic boolean")


def without_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``documents``, with all their columns, that :func:`score_severity` doesn't call toxic."""
    position = documents.columns.index("text")

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            scores = np.array([model.score(text) for text in batch.column(position).to_pylist()])
            yield batch.filter(pa.array((model.exceeds(scores) <= 0.5).all(1)))

    return documents.mapInArrow(batches, documents.schema)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = read_table(spark, data_dir, "documents")
    return score_severity(documents, train(documents, read_table(spark, data_dir, "labels")))
