"""Brute-force reference implementations of the operators, favoring simplicity over performance."""

import hashlib
import math
import re
from collections import Counter
from fractions import Fraction

import regex
import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def hash64(text):
    return xxhash.xxh64_intdigest(text.encode(), 42)


def to_signed64(value):
    return value - (1 << 64) if value >> 63 else value


def doc_sort_key(doc_id, text):
    return (
        doc_id is None,
        doc_id or 0,
        42 if text is None else to_signed64(hash64(text)),
    )


def simhash(shingles):
    hashes = [hash64(" ".join(shingle)) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def covered_positions(sequence, width, counts):
    starts = (
        start
        for start, window in enumerate(sliding_windows(sequence, width))
        if counts[window] > 1
    )
    return {start + offset for start in starts for offset in range(width)}


def remove_repeated_substrings(texts, width):
    docs = [words(text) for text in texts]
    counts = Counter(
        window for tokens in docs for window in sliding_windows(tokens, width)
    )
    removals = (covered_positions(tokens, width, counts) for tokens in docs)
    return [
        [word for i, word in enumerate(tokens) if i not in removed]
        for tokens, removed in zip(docs, removals)
    ]


def fingerprint(text, width=4):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return simhash(sliding_windows(tokens, min(width, len(tokens))) if tokens else [])


def components(values, max_distance):
    """Return the connected components formed by linking values within Hamming distance ``max_distance``."""
    groups = []
    for value in set(values):
        adjacent = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            frozenset({value}).union(*adjacent)
        ]
    return set(groups)


def split_into_chunks(lines, rolling_lines=2, min_lines=2):
    hashes = [hash64(line) for line in lines]
    rolling = []
    for i in range(len(lines)):
        value = 0
        for lag in range(min(rolling_lines, i + 1)):
            value ^= (hashes[i - lag] << lag | hashes[i - lag] >> 64 - lag) % (1 << 64)
        rolling.append(to_signed64(value))
    boundaries = [
        end
        for end in range(min_lines, len(lines) - min_lines + 1)
        if all(
            rolling[end - 1] < rolling[i]
            for i in range(end - min_lines, end + min_lines - 1)
            if i != end - 1
        )
    ]
    max_len = 4 * min_lines
    spans = zip([0, *boundaries], [*boundaries, len(lines)])
    return [
        range(start, min(start + max_len, end))
        for first, end in spans
        for start in range(first, end, max_len)
    ]


def without_repeated_chunks(
    docs, keep_first, digest=tuple, rolling_lines=2, min_lines=2
):
    """Map each distinct ``(doc_id, text)`` to its text with duplicate chunks removed."""
    doc_lines = {
        doc: doc[1].split("\n")
        for doc in sorted(set(docs), key=lambda doc: doc_sort_key(*doc))
        if doc[1] is not None
    }

    def get_eligible_chunks(doc, spans):
        contents = ((span, tuple(doc_lines[doc][i] for i in span)) for span in spans)
        return [
            (span, lines)
            for span, lines in contents
            if sum(bool(words(line)) for line in lines) >= min_lines
        ]

    doc_chunks = {
        doc: get_eligible_chunks(
            doc, split_into_chunks(lines, rolling_lines, min_lines)
        )
        for doc, lines in doc_lines.items()
    }
    digest_counts = Counter(
        digest(lines) for chunks in doc_chunks.values() for _, lines in chunks
    )
    occurrences = {}
    for doc, chunks in doc_chunks.items():
        candidates = [
            span for span, lines in chunks if digest_counts[digest(lines)] > 1
        ]
        covered = {i for span in candidates for i in span}
        neighbors = {
            i + offset
            for i in covered
            for offset in range(-4 * min_lines, 4 * min_lines + 1)
        } - covered
        windows = (
            range(i, i + min_lines + 1) for i in range(len(doc_lines[doc]) - min_lines)
        )
        for span, lines in get_eligible_chunks(
            doc,
            sorted([*candidates, *filter(neighbors.intersection, windows)], key=tuple),
        ):
            occurrences.setdefault(lines, []).append((doc, span))
    duplicates = (
        occurrence
        for group in occurrences.values()
        if len(group) > 1
        for occurrence in group[keep_first:]
    )
    removed = {(doc, i) for doc, span in duplicates for i in span}
    return {
        doc: doc[1]
        and "\n".join(
            line for i, line in enumerate(doc[1].split("\n")) if (doc, i) not in removed
        )
        for doc in docs
    }


def contamination(docs, items, shingle_words=5, min_similarity=0.8, max_distance=17):
    """Find contamination by comparing every window of every document with every benchmark item."""

    def tokenize(text):
        return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    def get_shingles(tokens):
        return sliding_windows(tokens, min(shingle_words, len(tokens)))

    passages = {tokenize(text) for _, text in items} - {()}
    passage_freq = Counter(
        shingle for passage in passages for shingle in set(get_shingles(passage))
    )

    def sum_weights(counts):
        return sum(
            count / (1 + math.log(passage_freq[shingle]))
            for shingle, count in counts.items()
        )

    matches = []
    for doc_id, text in set(docs):
        tokens = tokenize(text)
        vocab = set(tokens)
        for item_id, passage in {
            (item_id, tokenize(text))
            for item_id, text in items
            if vocab & set(tokenize(text))
        }:
            if len(passage) < shingle_words and passage != tokens:
                continue
            item_counts = Counter(get_shingles(passage))
            candidates = []
            n_words = min(len(passage), len(tokens))
            for start, window in enumerate(sliding_windows(tokens, n_words)):
                window_counts = Counter(get_shingles(window))
                similarity = round(
                    sum_weights(window_counts & item_counts)
                    / (
                        sum_weights(item_counts) + (window_counts - item_counts).total()
                    ),
                    9,
                )
                if similarity >= min_similarity:
                    distance = (
                        simhash(get_shingles(window)) ^ simhash(get_shingles(passage))
                    ).bit_count()
                    candidates += (
                        [(-similarity, start, distance)]
                        if distance <= max_distance
                        else []
                    )
            if candidates:
                neg_similarity, start, distance = min(candidates)
                matches.append(
                    (doc_id, item_id, start, n_words, distance, -neg_similarity)
                )
    return matches


def targets(sizes, weights, budget, max_rate):
    """Allocate the budget by weight, capping each source at ``max_rate`` times its size and redistributing the rest."""
    allocated = {source: Fraction(0) for source in sizes if not weights[source]}
    while remaining := [source for source in sizes if source not in allocated]:
        unit_share = (budget - sum(allocated.values())) / Fraction(
            sum(weights[source] for source in remaining)
        )
        capped = {
            src: max_rate * sizes[src]
            for src in remaining
            if unit_share * weights[src] > max_rate * sizes[src]
        }
        allocated |= capped or {
            source: unit_share * weights[source] for source in remaining
        }
    return allocated


def exact_duplicates(docs):
    """Return ``(doc_id, keep_id, group_size, kept, sha256)`` for each ``(doc_id, text)``."""
    groups = {}
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    return [
        (doc_id, ids[0], len(ids), i == 0, hashlib.sha256(text.encode()).digest())
        for text, ids in groups.items()
        for i, doc_id in enumerate(ids)
    ]


def hard_negatives(
    rows, is_anchor, positives=5, negatives=3, percent=(50, 95), scale=256
):
    """Mine hard negatives by scoring every valid row against every anchor."""
    valid_rows = [
        (vec_id, tuple(math.floor(scale * value) for value in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    for anchor_id, anchor, anchor_label in {
        row for row in valid_rows if is_anchor(row[0])
    }:
        scored = [
            (sum(x * y for x, y in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        ]
        ranked = sorted(scored, key=lambda row: (-row[0], row[1]))
        for pos_score, pos_id, _ in [
            row for row in ranked if row[2] == anchor_label and row[1] != anchor_id
        ][:positives]:
            candidates = [
                row
                for row in ranked
                if row[2] != anchor_label
                and percent[0] * pos_score <= 100 * row[0] <= percent[1] * pos_score
            ]
            for rank, (neg_score, neg_id, _) in enumerate(candidates[:negatives], 1):
                yield anchor_id, pos_id, rank, neg_id, pos_score, neg_score


def log_likelihood_ratios(examples, texts, discount=0.75):
    """Score texts with per-class Kneser-Ney models, shrinking counts toward the pooled counts where classes agree."""

    def get_bigrams(text):
        tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        return sliding_windows(
            [
                "^",
                *(
                    term
                    for token in tokens
                    for term in (token[:5], f"-{token[5:]}")
                    if term != "-"
                ),
            ],
            2,
        )

    bigram_counts = (Counter(), Counter())
    doc_freqs = (Counter(), Counter())
    for text, label in examples:
        bigram_counts[label].update(get_bigrams(text))
        doc_freqs[label].update(
            {*get_bigrams(text), *(term for _, term in get_bigrams(text))}
        )
    class_sizes = [
        1 + sum(count for key, count in freqs.items() if isinstance(key, str))
        for freqs in doc_freqs
    ]
    class_shares = [size / sum(class_sizes) for size in class_sizes]
    pooled = bigram_counts[0] + bigram_counts[1]
    frequent_ngrams = {
        key for key, count in (doc_freqs[0] + doc_freqs[1]).items() if count > 1
    }
    vocab = {key for key in frequent_ngrams if isinstance(key, str)}

    def get_class_weight(ngram):
        counts = [freqs[ngram] for freqs in doc_freqs]
        rates = [count / share for count, share in zip(counts, class_shares)]
        g_statistic = 2 * sum(
            count * math.log(rate / sum(counts))
            for count, rate in zip(counts, rates)
            if count
        )
        return (max(rates) >= 2 * min(rates)) / (1 + math.exp((15.1 - g_statistic) / 2))

    def compute_log_likelihoods(label):
        def interpolate(class_count, pooled_count, weight):
            return (
                weight * class_count / class_shares[label] + (1 - weight) * pooled_count
            )

        class_contexts, pooled_contexts = (
            Counter(term for _, term in bigrams)
            for bigrams in (bigram_counts[label], pooled)
        )
        contexts = {
            term: interpolate(
                class_contexts[term], pooled_contexts[term], get_class_weight(term)
            )
            for term in vocab
        }
        contexts |= {
            "^": 0,
            "?": 1
            + sum(
                count for term, count in pooled_contexts.items() if term not in vocab
            ),
        }
        smoothing = sum(min(count, discount) for count in contexts.values()) / len(
            contexts
        )
        counts = {
            bigram: interpolate(
                bigram_counts[label][bigram],
                pooled[bigram],
                max(get_class_weight(bigram), get_class_weight(bigram[1])),
            )
            for bigram in frequent_ngrams - vocab
        }

        def get_probability(previous, term):
            continuation = (
                max(contexts.get(term, contexts["?"]) - discount, 0) + smoothing
            ) / sum(contexts.values())
            successors = [bigram for bigram in pooled if bigram[0] == previous]
            total = 1 + sum(
                counts[bigram] - pooled[bigram]
                for bigram in successors
                if bigram in counts
            )
            total += (
                len(examples)
                if previous == "^"
                else sum(n for bigram, n in pooled.items() if bigram[1] == previous)
            )
            seen_probs = {
                bigram[1]: max(counts[bigram] - discount, 0) / total
                for bigram in successors
                if bigram in counts
            }
            return (
                seen_probs.get(term, 0) + (1 - sum(seen_probs.values())) * continuation
            )

        return [
            sum(math.log(get_probability(*bigram)) for bigram in get_bigrams(text))
            for text in texts
        ]

    return [
        positive - negative
        for negative, positive in zip(
            compute_log_likelihoods(0), compute_log_likelihoods(1)
        )
    ]


def evaluate_quality_rules(text):
    """Return the five quality metrics of a text and a violation flag for each default rule."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    chars, n_words = "".join(tokens), len(tokens)
    n_symbols = sum(char in "#*$%&|<>" for char in chars)
    n_dup_lines = sum(count - 1 for count in Counter(lines).values())
    n_repeat_words = len(
        covered_positions(tokens, 5, Counter(sliding_windows(tokens, 5)))
    )
    n_alpha_words = sum(
        any(char.isalpha() or not char.isascii() for char in word) for word in tokens
    )
    violations = {
        "too_short": n_words < 10,
        "repeated_words": 5 * n_repeat_words > n_words,
        "repeated_lines": n_dup_lines > 2 and 10 * n_dup_lines > 3 * len(lines),
        "symbols": 10 * n_symbols > n_words,
        "word_length": not 2 * n_words <= len(chars) <= 15 * n_words,
        "capitals": 2 * sum("A" <= char <= "Z" for char in chars) > len(chars),
        "few_letters": 2 * n_alpha_words < n_words,
        "dominant_pair": any(
            count > max(3, n_words / 10)
            for count in Counter(sliding_windows(tokens, 2)).values()
        ),
    }
    return (n_words, len(chars), n_symbols, n_dup_lines, n_repeat_words), violations


def quality(text):
    """Return the five quality metrics of a text and whether it passes all default rules."""
    metrics, violations = evaluate_quality_rules(text)
    return *metrics, not any(violations.values())
