"""All credentials in this module are fake, either handwritten or produced by a seeded random generator."""

import hashlib
import math
import random
import re
import string

import pytest

from syncline.llm import queries
from syncline.llm.automata import Automaton

BENIGN_TEXT = (
    "The internationalization of responsibilities means well-known-and-understood counterrevolutionary"
    " practices under /usr/local/share/documentation and some_long_variable_name_here remain."
)


def fake_secret(seed, prefix, alphabet, length):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def fake_service_key(seed):
    return fake_secret(seed, "demo_key_", string.ascii_letters + string.digits, 30)


def base_spans(text, group=0):
    assignment_pattern = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = (
        ("assign", f"(?ai){assignment_pattern}", 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    )
    spans = [
        (match.start(group), rank, kind, match.end(group))
        for rank, (kind, pattern, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def test_likelihoods_approximate_generating_distribution():
    def random_id(seed):
        """Return a prefix plus a geometrically distributed number of digits (continuation probability 0.75)."""
        rng = random.Random(seed)
        return "id-" + "".join(
            rng.choice(string.digits) for _ in iter(lambda: rng.random() < 0.75, False)
        )

    automaton = Automaton.infer(map(random_id, range(20_000)))
    for length in range(8):
        assert automaton.log_likelihood("id-" + "7" * length) == pytest.approx(
            math.log(0.25 * 0.075**length), abs=0.25
        )


def test_state_merging_preserves_fixed_prefix_and_collapses_random_suffix():
    automaton = Automaton.infer(fake_service_key(seed) for seed in range(300))
    assert len("demo_key_") < len(automaton.steps) < 20
    assert (
        automaton.log_likelihood(fake_service_key(-1))
        > automaton.log_likelihood(f"mode{fake_service_key(-1)[4:]}") + 20
    )
    for transitions in automaton.steps:
        assert sum(
            math.exp(log_probability) for log_probability, _ in transitions.values()
        ) == pytest.approx(1)
