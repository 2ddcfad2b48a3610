"""Quality rules, run as a cascade that is ordered by cost-effectiveness and stops at the first rejection.

Cost is measured in *steps* rather than wall-clock time, so the same sample gives the same cascade on any
machine. Scanning a byte costs one step; allocating or hashing a word or line costs about thirty.
"""

import copy
import string
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from syncline.llm.columns import hash_sample, sanitized_text, with_struct_fields

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_NON_LETTER_BYTES = bytes(
    byte
    for byte in range(0x80)
    if chr(byte) not in string.ascii_letters + string.whitespace
)
_REPEAT_WINDOW = 5
_STEPS_PER_PIECE = 30


class TextMetrics:
    """Lazily computed metrics for one UTF-8 text. ``spent`` maps each computed metric to its cost in steps."""

    def __init__(self, text: bytes):
        self.text, self.spent = text, {}

    def spend(self, operation: str, *, n_bytes: int = 0, n_pieces: int = 0) -> None:
        """Record the cost of ``operation`` from the bytes it scans and the words or lines it allocates or hashes."""
        self.spent[operation] = n_bytes + _STEPS_PER_PIECE * n_pieces

    @cached_property
    def words(self) -> list[bytes]:
        words = self.text.split()
        self.spend("words", n_bytes=len(self.text), n_pieces=len(words))
        return words

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        lines = self.text.split(b"\n")
        self.spend("lines", n_bytes=len(self.text), n_pieces=2 * len(lines))
        return [line for line in lines if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - self._count("word_chars", _NON_WORD_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        return self._count("n_symbols", _SYMBOLS)

    @cached_property
    def n_capitals(self) -> int:
        return self._count("n_capitals", string.ascii_uppercase.encode())

    @cached_property
    def n_lettered_words(self) -> int:
        """The number of words containing a letter. All non-ASCII characters count as letters."""
        self.spend(
            "n_lettered_words", n_bytes=2 * len(self.text), n_pieces=self.n_words
        )
        return len(self.text.translate(None, _NON_LETTER_BYTES).split())

    @cached_property
    def n_dup_lines(self) -> int:
        self.spend("n_dup_lines", n_bytes=len(self.text), n_pieces=len(self.lines))
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def top_pair_uses(self) -> int:
        """The number of occurrences of the most frequent word bigram."""
        self.spend("top_pair_uses", n_pieces=2 * self.n_words)
        return max(Counter(self._windows(2)).values(), default=0)

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by 5-grams that occur more than once in the text."""
        self.spend("n_repeat_words", n_pieces=_REPEAT_WINDOW * self.n_words)
        ngram_counts = Counter(self._windows(_REPEAT_WINDOW))
        if len(ngram_counts) == ngram_counts.total():
            return 0
        self.spend("n_repeat_words", n_pieces=2 * _REPEAT_WINDOW * self.n_words)
        is_repeated = (
            np.fromiter(map(ngram_counts.get, self._windows(_REPEAT_WINDOW)), np.int64)
            > 1
        )
        return int(np.convolve(is_repeated, np.ones(_REPEAT_WINDOW, bool)).sum())

    def _count(self, operation: str, byte_values: bytes) -> int:
        self.spend(operation, n_bytes=len(self.text))
        return len(self.text) - len(self.text.translate(None, byte_values))

    def _windows(self, n_words: int) -> zip:
        return zip(*(islice(self.words, offset, None) for offset in range(n_words)))


class Rule(NamedTuple):
    """A named rejection predicate. Any work beyond reading metrics should be recorded with ``TextMetrics.spend``."""

    name: str
    rejects: Callable[[TextMetrics], bool]


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and mean cost on the sampled texts that pass all earlier rules."""

    rule: Rule
    selectivity: float
    steps: float


DEFAULT_RULES = (
    Rule("too_short", lambda text: text.n_words < 10),
    Rule("repeated_words", lambda text: 100 * text.n_repeat_words > 20 * text.n_words),
    Rule(
        "repeated_lines",
        lambda text: text.n_dup_lines > 2
        and 100 * text.n_dup_lines > 30 * len(text.lines),
    ),
    Rule("symbols", lambda text: 100 * text.n_symbols > 10 * text.n_words),
    Rule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
    Rule("capitals", lambda text: 2 * text.n_capitals > text.word_chars),
    Rule("few_letters", lambda text: 2 * text.n_lettered_words < text.n_words),
    Rule(
        "dominant_pair",
        lambda text: text.top_pair_uses > 3 and 10 * text.top_pair_uses > text.n_words,
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    report: Sequence[str] = (),
    sample_docs: int = 1_000,
) -> list[RuleEstimate]:
    """Order ``rules`` by rejections per step, profiled on up to ``sample_docs`` full texts.

    Each rule is evaluated on the texts that pass all earlier rules, so redundant rules go last. Metrics
    already required by earlier rules or by ``report`` add no cost. Ties are broken by lowest cost, then
    by position in ``rules``.
    """

    @arrow_udf("array<struct<rejects:boolean,spent:map<string,bigint>>>")
    def profile_batch(texts: pa.Array) -> pa.Array:
        trial_type = pa.struct(
            {"rejects": pa.bool_(), "spent": pa.map_(pa.string(), pa.int64())}
        )
        return pa.array(
            (_profile_rules(text.as_py(), rules, report) for text in texts),
            pa.list_(trial_type),
        )

    profiled = hash_sample(docs, sample_docs).select(
        xxhash64("text"), profile_batch(sanitized_text().cast("binary"))
    )
    # For each text not yet rejected, track its per-rule results and the operations already computed.
    passing = [
        (row.trials, {})
        for row in profiled.toDF("order", "trials").orderBy("order").take(sample_docs)
    ]

    def estimate_rule(index: int) -> RuleEstimate:
        rejections = sum(trials[index].rejects for trials, _ in passing)
        steps = sum(
            cost
            for trials, cached in passing
            for op, cost in trials[index].spent.items()
            if op not in cached
        )
        return RuleEstimate(
            rules[index],
            rejections / max(len(passing), 1),
            steps / max(len(passing), 1),
        )

    plan, remaining = [], list(range(len(rules)))
    while remaining:
        estimates = {i: estimate_rule(i) for i in remaining}
        best = max(
            remaining,
            key=lambda i: (
                estimates[i].selectivity / (estimates[i].steps + 1),
                -estimates[i].steps,
            ),
        )
        plan.append(estimates[best])
        remaining.remove(best)
        passing = [
            (trials, cached | trials[best].spent)
            for trials, cached in passing
            if not trials[best].rejects
        ]
    return plan


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    report: Sequence[str] = (),
    sample_docs: int = 1_000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and a column for each ``TextMetrics`` metric named in ``report``.

    A text is kept if no rule rejects it. Rules run in the order chosen by ``plan_cascade``, which affects
    runtime and which of several failing rules is reported, but never which rows are kept. The order is
    deterministic for the same rows, regardless of partitioning.

    Null text is treated as empty, with all metrics 0. Texts are never truncated. A text exactly on a default
    threshold passes. Each row is evaluated on its text alone, so ids and duplicate rows have no effect.
    Empty input produces empty output. Other columns are preserved unless their names match an output column.
    """
    cascade = [
        estimate.rule
        for estimate in plan_cascade(
            docs, rules, report=report, sample_docs=sample_docs
        )
    ]
    fields = {"kept": pa.bool_(), "rejected_by": pa.string()} | dict.fromkeys(
        report, pa.int64()
    )

    @arrow_udf(
        ", ".join(
            ["kept boolean, rejected_by string", *(f"{name} bigint" for name in report)]
        )
    )
    def run_cascade(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _apply_cascade(TextMetrics(text.as_py()), cascade, report)
                for text in texts
            ),
            pa.struct(fields),
        )

    return with_struct_fields(
        docs, run_cascade.asNondeterministic()(sanitized_text().cast("binary"))
    )


def _apply_cascade(
    text: TextMetrics, cascade: Sequence[Rule], report: Sequence[str]
) -> tuple:
    rejected_by = next((rule.name for rule in cascade if rule.rejects(text)), None)
    return rejected_by is None, rejected_by, *(getattr(text, name) for name in report)


def _profile_rules(
    text: bytes, rules: Sequence[Rule], report: Sequence[str]
) -> list[tuple[bool, dict[str, int]]]:
    report_metrics = TextMetrics(text)
    _apply_cascade(report_metrics, (), report)
    trials = []
    for rule in rules:
        metrics = copy.copy(report_metrics)
        metrics.spent = {}
        trials.append((bool(rule.rejects(metrics)), metrics.spent))
    return trials
