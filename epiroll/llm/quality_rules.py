"""Quality rules applied as a short-circuit cascade.

Every rule is a test on the facts of one text (word, symbol, line and
repetition counts).  Facts are computed when a rule first asks for them, so a
text rejected by an early rule never pays for the later ones.  The order is
measured, not guessed: on a bounded sample each rule's cost and share of
rejected texts are taken, and rules run by rejections per second.  The order
changes the time only, never which texts are kept.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiroll.llm.text import SPACES, words_of

SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class TextFacts:
    """Counts of one text, each computed on first use.  Null counts as empty."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return words_of(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """The lines that hold at least one word."""
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a three-word window that the text holds twice or more, the first time included."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        covered = end = 0
        for start, window in enumerate(windows):
            if times[window] > 1:
                covered += start + 3 - max(start, end)
                end = start + 3
        return covered

    @cached_property
    def n_upper(self) -> int:
        """ASCII capitals, enough to tell shouting in any language that has them."""
        joined = b"".join(self.words)
        return len(joined) - len(joined.translate(None, CAPITALS))


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a text that must go."""

    name: str
    rejects: Callable[[TextFacts], bool]


def too_short(facts: TextFacts) -> bool:
    return facts.n_words < 50


def repetitive(facts: TextFacts) -> bool:
    return 100 * facts.n_repeat_words > 50 * facts.n_words


def symbol_heavy(facts: TextFacts) -> bool:
    """More than one symbol in five words: markup, tables and decorated words."""
    return 5 * facts.n_symbols > facts.n_words


def shouting(facts: TextFacts) -> bool:
    return 10 * facts.n_upper > 4 * facts.word_chars


def repeats_lines(facts: TextFacts) -> bool:
    """Three or more repeated lines that make up over three tenths of the text's lines."""
    return facts.n_dup_lines >= 3 and 10 * facts.n_dup_lines > 3 * len(facts.lines)


def odd_word_length(facts: TextFacts) -> bool:
    """A mean word length outside 2 to 15 characters: broken encodings, keys, run-together text."""
    return not 2 * facts.n_words <= facts.word_chars <= 15 * facts.n_words


BASE_RULES = (Rule("too_short", too_short), Rule("repetitive", repetitive))
RULES = BASE_RULES + (
    Rule("symbol_heavy", symbol_heavy),
    Rule("shouting", shouting),
    Rule("repeats_lines", repeats_lines),
    Rule("odd_word_length", odd_word_length),
)


def by_rejections_per_second(texts: Sequence[str | None], rules: Sequence[Rule]) -> list[Rule]:
    """``rules`` in the order of rejected texts per second spent, measured on ``texts``.

    Each rule is timed on fresh facts, so it pays for all it needs.  Without
    texts, and between rules that reject nothing, the cheaper or earlier goes first.
    """
    if not texts:
        return list(rules)
    measured = []
    for position, rule in enumerate(rules):
        facts = [TextFacts(text) for text in texts]
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, facts))
        seconds = time.perf_counter() - began
        measured.append((-rejected / max(seconds, 1e-9), seconds, position, rule))
    return [rule for *_, rule in sorted(measured, key=lambda m: m[:3])]


def ordered_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                  sample_rows: int = 300, sample_chars: int = 100_000) -> list[Rule]:
    """The rules ordered by a sample of at most ``sample_rows`` texts of ``docs``.

    Only the timing sample is bounded: texts over ``sample_chars`` are left out
    of it so that it stays small on the driver.
    """
    sample = (docs.select(F.col(text).alias("text")).where(F.length("text") <= sample_chars)
              .sample(fraction=0.1, seed=17).limit(sample_rows))
    return by_rejections_per_second([row.text for row in sample.collect()], rules)


def cascade(rules: Sequence[Rule], facts: Sequence[str] = ()):
    """A column function of a text: ``struct(kept boolean, <facts> long)``.

    Rules run in the given order and stop at the first that rejects.  ``facts``
    names counts of ``TextFacts`` to report for every text, kept or not.
    """
    schema = ", ".join(["kept boolean", *(f"{name} long" for name in facts)])

    @F.pandas_udf(schema)
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            known = TextFacts(text)
            kept = not any(rule.rejects(known) for rule in rules)
            rows.append((kept, *(getattr(known, name) for name in facts)))
        return pd.DataFrame(rows, columns=["kept", *facts])

    return judge


def passing(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns unchanged.

    A null text counts as empty; repeated rows are judged one by one, alike.
    """
    judge = cascade(ordered_rules(docs, rules, text))
    return docs.where(judge(F.col(text)).getField("kept"))
