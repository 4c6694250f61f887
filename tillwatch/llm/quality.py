"""Quality filtering: drop low-quality lines, then reject documents that lost too many words."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.documents import (
    let,
    text_or_empty,
    total,
    unwrap_columns,
    word_count,
    words,
    wrap_columns,
)

# Link and button labels. These must match the whole line.
NAVIGATION_LINES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "click here",
    "share this",
    "log in",
    "sign in",
    "sign up",
    "about us",
    "contact us",
)
# Phrases from legal notices and site boilerplate. These match anywhere in a short line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "copyright ©",
    "copyright (c)",
    "licensed under",
    "released under the",
    "spdx-license-identifier",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_SENTENCE_END = r"[.!?:;…。！？।؟][\p{Pe}\p{Pf}\"']*\s*\z"
_SYMBOL_RUN = r"[!?#*$%&@~^=+_<>]{2,}"
_MENU_SEPARATORS = ("|", "•", " > ", " » ", " › ", " · ", " / ")


@dataclass(frozen=True)
class LineRules:
    """Filter rules for non-blank lines. The first matching rule is the failure reason.

    - ``navigation``: the line is one of ``navigation_lines``, or is a menu: two or more separators,
      with at most ``menu_item_words`` words per item.
    - ``boilerplate``: it has at most ``notice_words`` words and one of ``boilerplate_phrases``.
    - ``punctuation``: it has at most ``fragment_words`` words and no terminal punctuation, or it
      has three or more symbol runs such as "!!" and more than ``mark_runs_per_word`` runs per word.
    """

    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    menu_item_words: int = 3
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_words: int = 20
    fragment_words: int = 5
    mark_runs_per_word: float = 0.3

    def failure(self, line: Column, n_words: Column) -> Column:
        """Return the name of the first rule that ``line`` fails, or null if it passes."""
        navigation_pattern = (
            rf"\A\W*+(?:{_build_alternation(self.navigation_lines)})\W*+\z"
        )
        is_menu = reduce(
            or_, (line.contains(sep.strip()) for sep in _MENU_SEPARATORS)
        ) & let(
            F.regexp_count(line, F.lit(_build_alternation(_MENU_SEPARATORS))),
            lambda n_seps: (n_seps >= 2)
            & (n_words - n_seps <= (n_seps + 1) * self.menu_item_words),
        )
        is_boilerplate = (n_words <= self.notice_words) & F.lower(line).rlike(
            _build_alternation(self.boilerplate_phrases)
        )
        is_fragment = (n_words <= self.fragment_words) & ~line.rlike(_SENTENCE_END)
        is_noisy = F.regexp_count(line, F.lit(_SYMBOL_RUN)) > F.greatest(
            n_words * self.mark_runs_per_word, F.lit(2)
        )
        return (
            F.when(n_words == 0, F.lit(None))
            .when(line.rlike(f"(?iU){navigation_pattern}") | is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_fragment | is_noisy, "punctuation")
        )


def assess_quality(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    max_loss: float = 0.5,
    min_words: int = 20,
    window_words: int = 8,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Filter the lines of each document's ``text`` and add quality metrics, without a shuffle.

    Lines that fail ``rules`` are removed and counted in ``n_navigation_lines``,
    ``n_boilerplate_lines`` and ``n_punctuation_lines``; ``n_removed_words`` counts their words.

    These metrics are computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words`` (words covered
    by a duplicate n-gram of ``window_words`` words). ``base_failed`` flags texts with fewer than
    ``min_words`` words or more than ``max_repeat_percent`` percent repeated words. A document is
    ``kept`` unless it is flagged or the fraction of words removed exceeds ``max_loss``.

    Rows are processed independently, so ids may be null or duplicated. Null or empty texts have
    zero counts and are not kept. Blank lines are preserved. A value equal to its threshold passes.
    Runtime is O(n log n) in the text length. Empty input produces empty output. Other columns are
    preserved unless an output column has the same name.
    """
    text = text_or_empty()
    metrics = F.struct(
        let(
            words(text), lambda tokens: _compute_word_metrics(tokens, window_words)
        ).alias("words"),
        F.transform(
            F.split(text, "\n"), lambda line: _evaluate_line(line, rules)
        ).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("symbols"),
    )
    # A generator stops the optimizer from inlining the metrics into every filter that uses them.
    with_metrics = wrap_columns(docs, measures=metrics).select(
        "row", F.inline_outer(F.array("measures"))
    )

    n_words = F.col("words.count")
    n_repeat_words = F.col("words.repeated")
    non_blank_lines = F.filter("lines", lambda line: line.n_words > 0).text
    valid_lines = F.filter("lines", lambda line: line.failure.isNull())
    n_removed_words = total(
        F.filter("lines", lambda line: line.failure.isNotNull()).n_words
    )
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return unwrap_columns(
        with_metrics,
        text=F.array_join(valid_lines.text, "\n"),
        n_words=n_words,
        word_chars=F.col("words.chars"),
        n_symbols=F.col("symbols").cast("bigint"),
        n_dup_lines=(
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
        ).cast("bigint"),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (n_removed_words <= max_loss * n_words),
        n_navigation_lines=_count_failing_lines("navigation"),
        n_boilerplate_lines=_count_failing_lines("boilerplate"),
        n_punctuation_lines=_count_failing_lines("punctuation"),
        n_removed_words=n_removed_words,
    )


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def _evaluate_line(line: Column, rules: LineRules) -> Column:
    return let(
        word_count(line),
        lambda count: F.struct(
            line.alias("text"),
            count.alias("n_words"),
            rules.failure(line, count).alias("failure"),
        ),
    )


def _count_failing_lines(rule: str) -> Column:
    return F.size(F.filter("lines", lambda line: line.failure == rule)).cast("bigint")


def _compute_word_metrics(tokens: Column, ngram_size: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(tokens) - ngram_size + 1)
    # The hash check can only rule out duplicate n-grams, but lets most texts skip the exact count.
    may_have_duplicates = (F.size(tokens) > ngram_size) & _has_duplicate_ngram_hashes(
        tokens, ngram_size
    )
    return F.struct(
        F.size(tokens).cast("bigint").alias("count"),
        F.length(F.array_join(tokens, "")).cast("bigint").alias("chars"),
        F.when(may_have_duplicates, _count_repeated_words(tokens, starts, ngram_size))
        .otherwise(0)
        .alias("repeated"),
    )


def _has_duplicate_ngram_hashes(tokens: Column, ngram_size: int) -> Column:
    """Check for duplicate n-gram hashes, where n is the largest power of two <= ``ngram_size``."""

    def double_ngram_length(hashes: Column, length: int) -> Column:
        def combine_hashes(left: Column, right: Column) -> Column:
            return F.shiftleft(left, length % 31).bitwiseXOR(right)

        return let(
            hashes,
            lambda arr: F.zip_with(
                arr, F.slice(arr, length + 1, F.size(arr)), combine_hashes
            ),
        )

    word_hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    ngram_hashes = reduce(
        double_ngram_length,
        (2**power for power in range(ngram_size.bit_length() - 1)),
        word_hashes,
    )
    return let(
        F.array_compact(ngram_hashes),
        lambda arr: F.size(F.array_distinct(arr)) < F.size(arr),
    )


def _count_repeated_words(tokens: Column, starts: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        text = F.array_join(F.slice(tokens, start, ngram_size), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                F.get(sorted_ngrams, i - 1).text, F.get(sorted_ngrams, i + 1).text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(sorted_starts, i - 1), F.lit(ngram_size))

        return total(F.transform(sorted_starts, count_newly_covered))

    return let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
