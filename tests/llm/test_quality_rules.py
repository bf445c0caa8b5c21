from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiroll.llm import quality_rules as rules

CLEAN = " ".join(f"word{k}" for k in range(80))


def repeat_words_by_position(words):
    """Words that lie in any three-word window found twice, counted one position at a time."""
    windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    inside = [any(0 <= s and s + 3 <= len(words) and windows[tuple(words[s:s + 3])] > 1 for s in range(k - 2, k + 1))
              for k in range(len(words))]
    return sum(inside)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=30))
def test_repeated_words_match_a_count_by_position(words):
    assert rules.TextFacts(" ".join(words)).n_repeat_words == repeat_words_by_position(words)


def test_counts_of_one_text():
    facts = rules.TextFacts("É# b*\n\n b* \nÉ# b*\r\nÉ# b*\n  x")
    assert (facts.n_words, facts.word_chars, facts.n_symbols) == (8, 16, 7)
    assert facts.n_dup_lines == 1  # the line that ends in \r differs


@pytest.mark.parametrize("text, kept", [
    (CLEAN, True), (None, False), ("", False), ("few words", False), ("same " * 100, False),
    (CLEAN.replace(" ", "*** "), False), (CLEAN.upper(), False), (CLEAN + "\nx y" * 5, False),
])
def test_each_rule_rejects_its_kind(text, kept):
    facts = rules.TextFacts(text)
    assert any(rule.rejects(facts) for rule in rules.RULES) is not kept


def test_rules_run_by_rejections_per_second_and_stop_early():
    calls = []

    def slow(facts):
        calls.append("slow")
        return sum(range(200_000)) < 0

    def quick(facts):
        calls.append("quick")
        return "bad" in facts.text

    given_order = [rules.Rule("slow", slow), rules.Rule("quick", quick)]
    ordered = rules.by_rejections_per_second(["bad", "good"], given_order)
    assert [r.name for r in ordered] == ["quick", "slow"]
    calls.clear()
    judge = rules.cascade(ordered).func
    import pandas as pd
    assert judge(pd.Series(["bad", "good"]))["kept"].tolist() == [False, True]
    assert calls == ["quick", "quick", "slow"]
    assert rules.by_rejections_per_second([], given_order) == given_order


def test_rows_and_columns_stay_as_they_are(odd_docs, no_docs):
    kept = rules.passing(odd_docs)
    assert kept.schema == odd_docs.schema
    assert kept.count() == 0
    assert rules.passing(odd_docs, [rules.Rule("blank", lambda f: not f.n_words)]).count() == 8
    assert rules.passing(no_docs).count() == 0
