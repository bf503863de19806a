from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starstream.llm import arrays, prefix_free, suffix_arrays, texts

examples = settings(max_examples=150, deadline=None, database=None, derandomize=True)
repetitive_bytes = st.builds(
    lambda pattern, repeats, suffix: (pattern * repeats + suffix).encode(),
    st.text("ab\x00", max_size=9),
    st.integers(1, 6),
    st.text("abc", max_size=8),
)


def flat(strings):
    return texts.flatten(pa.array(strings, pa.binary()))


def suffixes(strings):
    return [string[start:] for string in strings for start in range(len(string))]


@examples
@given(st.lists(repetitive_bytes, max_size=4))
def test_suffix_ranks_and_lcp_array_match_naive_sort(strings):
    data, offsets = flat(strings)
    all_suffixes = suffixes(strings)
    ranks = suffix_arrays.suffix_ranks(data, offsets)
    sorted_suffixes = sorted(all_suffixes)
    assert ranks.tolist() == [
        sorted_suffixes.index(suffix) + 1 for suffix in all_suffixes
    ]
    lcp = suffix_arrays.build_lcp_array(data, offsets, arrays.stable_argsort(ranks))
    assert lcp.tolist() == [
        max(n for n in range(len(suffix) + 1) if prev_suffix.startswith(suffix[:n]))
        for prev_suffix, suffix in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]


@examples
@given(st.lists(repetitive_bytes, max_size=5), st.integers(2, 4), st.integers(1, 5))
def test_prefix_free_parse_suffix_order_matches_naive_sort(
    strings, trigger_bytes, period
):
    data, offsets = flat(strings)
    parse = prefix_free.parse_texts(data, offsets, trigger_bytes, period)
    all_suffixes = suffixes(strings)
    order = prefix_free.sort_by_suffix(parse, np.arange(len(data)))
    assert [all_suffixes[position] for position in order] == sorted(all_suffixes)


def test_repetitive_text_produces_small_dictionary():
    passage = np.random.default_rng(0).bytes(2000)
    parse = prefix_free.parse_texts(*flat([passage[n:] for n in range(100)]), 8, 32)
    assert len(parse.dictionary) < 10_000


@examples
@given(repetitive_bytes, st.integers(1, 4))
def test_maximal_repeats_match_brute_force(text, min_length):
    spans_by_substring = defaultdict(list)
    for start in range(len(text)):
        for end in range(start + min_length, len(text) + 1):
            spans_by_substring[text[start:end]].append((start, end))
    expected_repeats = [
        spans
        for spans in spans_by_substring.values()
        if len({text[:start][-1:] for start, _ in spans}) > 1
        and len({text[end:][:1] for _, end in spans}) > 1
    ]
    data, offsets = flat([text])
    order = arrays.stable_argsort(suffix_arrays.suffix_ranks(data, offsets))
    lcp = suffix_arrays.build_lcp_array(data, offsets, order)
    repeats = suffix_arrays.maximal_repeats(data, offsets, order, lcp, min_length)
    assert len(repeats.examples) == len(expected_repeats)
    covered_mask = arrays.spans_to_mask(
        repeats.starts, repeats.starts + repeats.lengths, len(text)
    )
    assert set(np.flatnonzero(covered_mask)) == {
        position
        for spans in expected_repeats
        for span in spans
        for position in range(*span)
    }
