"""Two interpolated Kneser-Ney bigram models, one per class, with pooled counts for rare n-grams.

Independently fitted models differ on every rare word by chance, and that noise overwhelms the few
discriminative words. Each n-gram's per-class count is therefore shrunk towards its pooled count. The stronger
the evidence that its document frequency differs between classes, the more weight the per-class count gets.

The models' *terms* are word stems and suffixes, so a stem generalises to unseen word forms. Counts are computed
in Spark. The model keeps the n-grams that occur in at least two examples and backs off for the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, greatest, least, ln, when

from syncline.llm.batches import (
    Words,
    hash_strings,
    lengths_to_offsets,
    with_memory_release,
    mix64,
    slice_by_bytes,
)
from syncline.workspace import scratch, stage

CLASSES = (0, 1)
# Tokenising, counting and scoring terms takes dozens of times more memory than the input text.
TERM_SLICE_BYTES = 256 << 10

_STEM_CHARS = 5
_DISCOUNT = 0.75
_START_TERM = np.uint64(0)
# The per-class count has weight 0.5 where a G-test gives p = 0.0001, and weight 0 unless the n-gram is
# at least twice as frequent in one class.
_G_STATISTIC_MIDPOINT = 15.1
_MIN_RATE_RATIO = 2.0
_COUNTS_SCHEMA = "previous bigint, term bigint, label int, uses bigint, pair_docs bigint, term_docs bigint"


@dataclass(frozen=True)
class Terms:
    """The hashed terms of a batch of texts, each paired with the preceding term."""

    hashes: np.ndarray
    previous: np.ndarray
    text_no: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Lowercase the texts, tokenise on non-alphanumeric characters, and split each word into stem and suffix."""
        words = Words.of(texts)
        encoded = words.values().dictionary_encode()
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary.view(pa.string())), r"[^\pL\pM\pN]+", " "
        )
        tokens = pc.split_pattern(normalised, " ")
        stems = pc.utf8_slice_codeunits(tokens.flatten(), 0, _STEM_CHARS)
        suffixes = pc.utf8_replace_slice(tokens.flatten(), 0, _STEM_CHARS, "")
        is_nonempty = (
            np.column_stack(
                [pc.binary_length(stems), pc.binary_length(suffixes)]
            ).ravel()
            > 0
        )
        hashes = np.column_stack(
            [hash_strings(stems), ~hash_strings(suffixes)]
        ).ravel()[is_nonempty]
        terms_by_word = pa.LargeListArray.from_arrays(
            lengths_to_offsets(is_nonempty)[2 * tokens.offsets.to_numpy()], hashes
        )

        terms = terms_by_word.take(encoded.indices)
        hashes = terms.flatten().to_numpy()
        offsets = terms.offsets.to_numpy()[words.word_offsets]
        previous = np.append(_START_TERM, hashes)
        previous[offsets] = _START_TERM
        return cls(
            hashes, previous[:-1], np.repeat(np.arange(len(texts)), np.diff(offsets))
        )

    def pairs(self) -> np.ndarray:
        return _pair_keys(self.previous, self.hashes)


@dataclass(frozen=True)
class ClassModels:
    """Log-probability ratios of class 1 to class 0, in backoff form.

    Each value array has one more entry than its sorted key array. The last entry is used for unknown keys.
    """

    terms: np.ndarray
    term_ratios: np.ndarray
    backoff_ratios: np.ndarray
    pairs: np.ndarray
    pair_ratios: np.ndarray

    def log_ratios(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood ratio of class 1 to class 0, and its term count."""
        terms = Terms.of(texts)
        pair_idx = _find_key_indices(self.pairs, terms.pairs())
        term_idx = _find_key_indices(self.terms, np.append(_START_TERM, terms.hashes))
        previous_idx = np.where(
            terms.previous == _START_TERM, term_idx[0], term_idx[:-1]
        )
        backoff_scores = (
            self.backoff_ratios[previous_idx] + self.term_ratios[term_idx[1:]]
        )
        ratios = np.where(
            pair_idx < len(self.pairs), self.pair_ratios[pair_idx], backoff_scores
        )
        return np.bincount(terms.text_no, ratios, len(texts)), np.bincount(
            terms.text_no, minlength=len(texts)
        )


def fit_class_models(examples: DataFrame) -> ClassModels:
    """Fit the models on ``text`` and a 0/1 ``label``. Pass a bounded sample, as model size grows with the input."""
    with scratch():
        sums = (
            F.sum(when(col("label") == label, col(name)).otherwise(0)).alias(
                f"{name}_{label}"
            )
            for name in ("uses", "pair_docs", "term_docs")
            for label in CLASSES
        )
        partial_counts = examples.select("text", "label").mapInArrow(
            with_memory_release(_count_pairs), _COUNTS_SCHEMA
        )
        pairs = stage(partial_counts.groupBy("previous", "term").agg(*sums))
        total_0, total_1 = (
            1 + (total or 0)
            for total in pairs.agg(F.sum("term_docs_0"), F.sum("term_docs_1")).first()
        )
        class_shares = np.array([total_0, total_1]) / (total_0 + total_1)

        terms = pairs.groupBy("term").agg(
            count("*").alias("contexts"),
            *(
                count_if(col(f"uses_{label}") > 0).alias(f"contexts_{label}")
                for label in CLASSES
            ),
            *(
                F.sum(f"{name}_{label}").alias(f"{name}_{label}")
                for name in ("uses", "term_docs")
                for label in CLASSES
            ),
        )
        term_stats = _collect_recurring_ngrams(terms, "term_docs", class_shares)
        pair_stats = _collect_recurring_ngrams(pairs, "pair_docs", class_shares)
        return _estimate_models(
            term_stats, pair_stats, class_shares, pairs.count(), examples.count()
        )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ["previous", "term", "label"]
    aggs = [([], "count_all"), ("is_new_pair", "sum"), ("is_new_term", "sum")]
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], TERM_SLICE_BYTES):
            terms = Terms.of(batch["text"][row_slice])
            occurrences = pa.table(
                {
                    "previous": terms.previous.view(np.int64),
                    "term": terms.hashes.view(np.int64),
                    "label": batch["label"][row_slice].take(terms.text_no),
                    "is_new_pair": _is_first_occurrence(terms.pairs(), terms.text_no),
                    "is_new_term": _is_first_occurrence(terms.hashes, terms.text_no),
                }
            )
            counts = occurrences.group_by(keys, use_threads=False).aggregate(aggs)
            yield from counts.rename_columns(
                [*keys, "uses", "pair_docs", "term_docs"]
            ).to_batches()


def _is_first_occurrence(keys: np.ndarray, text_no: np.ndarray) -> np.ndarray:
    """Return 1 for the first occurrence of each key in each text, and 0 elsewhere."""
    flags = np.zeros(len(keys), np.int64)
    flags[np.unique(keys + text_no.astype(np.uint64), return_index=True)[1]] = 1
    return flags


def _collect_recurring_ngrams(
    counts: DataFrame, doc_freq_prefix: str, class_shares: np.ndarray
) -> dict[str, np.ndarray]:
    """Collect the n-grams found in multiple documents, with ``trust`` as the weight of their per-class counts."""
    doc_freqs = [col(f"{doc_freq_prefix}_{label}") for label in CLASSES]
    output_cols = (name for name in counts.columns if "_docs_" not in name)
    table = (
        counts.filter(sum(doc_freqs) > 1)
        .select(
            *output_cols,
            _class_difference_probability(doc_freqs, class_shares.tolist()).alias(
                "trust"
            ),
        )
        .toArrow()
    )
    return {name: table[name].to_numpy() for name in table.column_names}


def _class_difference_probability(
    doc_freqs: list[Column], class_shares: list[float]
) -> Column:
    """Estimate the probability that the classes differ, using G / 2 as the log-likelihood ratio for a difference."""
    rates = [freq / share for freq, share in zip(doc_freqs, class_shares)]
    llr_terms = (
        when(freq > 0, freq * ln(rate / sum(doc_freqs))).otherwise(0)
        for freq, rate in zip(doc_freqs, rates)
    )
    probability = 1 / (1 + exp(_G_STATISTIC_MIDPOINT / 2 - sum(llr_terms)))
    return when(
        greatest(*rates) >= _MIN_RATE_RATIO * least(*rates), probability
    ).otherwise(0.0)


def _estimate_models(
    terms: dict[str, np.ndarray],
    pairs: dict[str, np.ndarray],
    class_shares: np.ndarray,
    n_pair_types: int,
    n_texts: int,
) -> ClassModels:
    start_row = {"term": _START_TERM, "uses_0": n_texts}
    terms = {
        name: np.append(values, values.dtype.type(start_row.get(name, 0)))
        for name, values in terms.items()
    }
    terms = _take_rows(terms, np.argsort(terms["term"].view(np.uint64)))
    term_keys = terms["term"].view(np.uint64)

    pair_terms = [pairs[name].view(np.uint64) for name in ("previous", "term")]
    pairs |= {
        "key": _pair_keys(*pair_terms),
        "previous": _find_key_indices(term_keys, pair_terms[0]),
        "term": _find_key_indices(term_keys, pair_terms[1]),
    }
    pairs = _take_rows(
        pairs, np.maximum(pairs["previous"], pairs["term"]) < len(term_keys)
    )
    pairs = _take_rows(pairs, np.argsort(pairs["key"]))

    model_0, model_1 = (
        _log_probabilities(terms, pairs, label, class_shares[label], n_pair_types)
        for label in CLASSES
    )
    term_ratios, backoff_ratios, pair_ratios = (
        (logp_1 - logp_0).astype(np.float32) for logp_0, logp_1 in zip(model_0, model_1)
    )
    return ClassModels(
        term_keys, term_ratios, backoff_ratios, pairs["key"], pair_ratios
    )


def _log_probabilities(
    terms: dict[str, np.ndarray],
    pairs: dict[str, np.ndarray],
    label: int,
    class_share: float,
    n_pair_types: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute one class's continuation probabilities, backoff weights and bigram probabilities in log space.

    Per-class counts are scaled to the combined size of both classes so they are comparable to the pooled counts.
    """
    contexts = terms["contexts"] + terms["trust"] * (
        terms[f"contexts_{label}"] / class_share - terms["contexts"]
    )
    contexts = np.append(contexts, n_pair_types - terms["contexts"].sum() + 1)
    discounted = np.maximum(contexts - _DISCOUNT, 0)
    continuation = (discounted + (contexts - discounted).mean()) / contexts.sum()

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.bincount(pairs["previous"], values, len(contexts))

    pooled_counts = pairs["uses_0"] + pairs["uses_1"]
    blend_weight = np.maximum(pairs["trust"], terms["trust"][pairs["term"]])
    blended_counts = pooled_counts + blend_weight * (
        pairs[f"uses_{label}"] / class_share - pooled_counts
    )
    discounted = np.maximum(blended_counts - _DISCOUNT, 0)
    # Pruned bigrams still count towards their context's total, so their probability mass goes to backoff.
    totals = (
        np.append(terms["uses_0"] + terms["uses_1"], 0)
        + sum_by_context(blended_counts - pooled_counts)
        + 1
    )
    backoff = 1 - sum_by_context(discounted) / totals
    pair_probs = (
        discounted / totals[pairs["previous"]]
        + backoff[pairs["previous"]] * continuation[pairs["term"]]
    )
    return np.log(continuation), np.log(backoff), np.log(np.append(pair_probs, 1))


def _take_rows(
    columns: dict[str, np.ndarray], indexer: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[indexer] for name, values in columns.items()}


def _pair_keys(previous: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return mix64(previous) + terms


def _find_key_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or ``len(sorted_keys)`` if it is absent."""
    indices = np.searchsorted(sorted_keys, query_keys)
    if not len(sorted_keys):
        return indices
    return np.where(
        sorted_keys.take(indices, mode="clip") == query_keys, indices, len(sorted_keys)
    )
