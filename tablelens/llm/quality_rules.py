"""Quality rules for documents, applied as a short-circuit cascade.

A document is rejected by the first rule that it breaks; later rules aren't computed for it.  So
the order of the rules sets the cost, and not the result.  A sample of the documents tells what
each rule costs and which documents it rejects; the cascade then begins with the rule that rejects
most per second, goes on with the one that rejects most of what is left per second, and so on.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shingles import BASE
from .spans import byte_set, span_hashes, spans

# About how many documents the costs and rejections are estimated on.
SAMPLE_DOCUMENTS = 2000
SAMPLE_SEED = 17

SPACES = " \t\n\v\f\r"
IN_WORD = ~byte_set(SPACES.encode())
SYMBOL = byte_set(b"#*$%&|<>")
LETTER = byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
BULLETS = ("-", "*", "•", "‣", "◦", "⁃")
WINDOW = 8


class Text:
    """Measures of one text, each computed when it is first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.data = np.frombuffer(self.text.encode(), np.uint8)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return spans(IN_WORD[self.data])

    @cached_property
    def n_words(self) -> int:
        return len(self.words[0])

    @cached_property
    def word_chars(self) -> int:
        """Characters in words; bytes that continue a character don't count."""
        return int(np.count_nonzero(IN_WORD[self.data] & (self.data & 0xC0 != 0x80)))

    @cached_property
    def n_symbols(self) -> int:
        return int(np.count_nonzero(SYMBOL[self.data]))

    @cached_property
    def lines(self) -> list[str]:
        """The lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, *self.words)

    @cached_property
    def n_stuttered_words(self) -> int:
        """Words equal to the one right before them."""
        return int(np.count_nonzero(self.hashes[1:] == self.hashes[:-1]))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in runs of eight words that the text has more than once, the first run included."""
        if self.n_words <= WINDOW:
            return 0
        hashes = self.hashes
        windows = np.zeros(self.n_words - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(BASE) + hashes[k:k + len(windows)]
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        again = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        depth = np.zeros(self.n_words + 1, np.int64)
        depth[again] += 1
        depth[again + WINDOW] -= 1
        return int(np.count_nonzero(np.cumsum(depth) > 0))

    @cached_property
    def n_letter_words(self) -> int:
        letters = np.concatenate([[0], np.cumsum(LETTER[self.data])])
        begins, ends = self.words
        return int(np.count_nonzero(letters[ends] > letters[begins]))

    @property
    def too_short_or_repetitive(self) -> bool:
        return self.n_words < 20 or 100 * self.n_repeat_words > 30 * self.n_words


# Each rule says whether a text breaks it.  The limits are those commonly used for web text.
RULES: dict[str, Callable[[Text], bool]] = {
    "word_length": lambda t: not 3 * t.n_words <= t.word_chars <= 10 * t.n_words,
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "repeated_lines": lambda t: 10 * t.n_dup_lines > 3 * len(t.lines),
    "stutter": lambda t: 10 * t.n_stuttered_words > 2 * t.n_words,
    "letters": lambda t: 10 * t.n_letter_words < 8 * t.n_words,
    "bullets": lambda t: 10 * sum(line.lstrip(SPACES).startswith(BULLETS) for line in t.lines) > 9 * len(t.lines),
    "ellipses": lambda t: 10 * sum(line.rstrip(SPACES).endswith(("...", "…")) for line in t.lines) > 3 * len(t.lines),
}


def best_order(costs: Mapping[str, float], rejected: Mapping[frozenset[str], int]) -> list[str]:
    """Rules by rejections per cost, each judged on what the rules before it leave.

    ``rejected`` counts sampled documents by the set of rules that they break.
    """
    order: list[str] = []
    while len(order) < len(costs):
        left = {broken: n for broken, n in rejected.items() if not broken.intersection(order)}
        gain = {rule: sum(n for broken, n in left.items() if rule in broken) for rule in costs if rule not in order}
        order.append(max(gain, key=lambda rule: (gain[rule] / max(costs[rule], 1e-9), -costs[rule])))
    return order


def cascade_order(documents: DataFrame, rules: Mapping[str, Callable[[Text], bool]]) -> list[str]:
    """The order in which to apply ``rules``, estimated on about ``SAMPLE_DOCUMENTS`` documents."""
    names = list(rules)

    def tried(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            broken, seconds = [], []
            for text in batch.column(0).to_pylist():
                fails, spent = [], []
                for name in names:
                    begin = time.perf_counter()
                    if rules[name](Text(text)):
                        fails.append(name)
                    spent.append(time.perf_counter() - begin)
                broken.append(fails)
                seconds.append(spent)
            yield pa.RecordBatch.from_arrays([pa.array(broken, pa.list_(pa.string())), pa.array(seconds, pa.list_(pa.float64()))],
                                             ["broken", "seconds"])

    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    sample = documents.select("text").sample(share, SAMPLE_SEED).mapInArrow(tried, "broken array<string>, seconds array<double>")
    groups = sample.groupBy("broken").agg(F.count("*").alias("n"), *[F.sum(F.get("seconds", F.lit(i))).alias(f"s{i}")
                                                                     for i in range(len(names))]).collect()
    costs = {name: sum(row[f"s{i}"] for row in groups) for i, name in enumerate(names)}
    return best_order(costs, {frozenset(row.broken): row.n for row in groups})


def judged(documents: DataFrame, measures: Sequence[str] = ("n_words",),
           rules: Mapping[str, Callable[[Text], bool]] = RULES) -> DataFrame:
    """doc_id, the asked ``measures`` of :class:`Text`, base_failed and kept for every row of ``documents``.

    ``base_failed`` marks texts of fewer than 20 words and those of which more than 30 % of the
    words are in repeated runs.  Other texts are kept unless they break one of ``rules``.  Null
    text counts as empty, so it fails.  Rows with equal or null ids are judged one by one.
    """
    order = cascade_order(documents, rules)

    def rows(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = []
            for value in batch.column(1).to_pylist():
                text = Text(value)
                failed = text.too_short_or_repetitive
                kept = not failed and not any(rules[name](text) for name in order)  # stops at the first broken rule
                found.append((*(getattr(text, name) for name in measures), failed, kept))
            columns = list(zip(*found, strict=True)) or [()] * (len(measures) + 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:-2]), *(pa.array(c, pa.bool_()) for c in columns[-2:])],
                ["doc_id", *measures, "base_failed", "kept"])

    schema = ["doc_id long", *(f"{name} long" for name in measures), "base_failed boolean", "kept boolean"]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, ", ".join(schema))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judged(read_table(spark, data_dir, "documents"),
                  ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
