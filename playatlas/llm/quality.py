"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in expressions."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    inline_outer,
    isnotnull,
    least,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from playatlas.llm.words import WORD_PATTERN, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦]"
ELLIPSIS_ENDINGS = ("...", "…")

# A word counts as repeated if it falls in a window of this many words that occurs more than once in the text.
REPEAT_WINDOW = 8

# Common articles, pronouns, prepositions, conjunctions and auxiliaries of each language.
STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu",
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec ce dans de des du en est et il la le les par pas pour que qui sur un une",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count, or on its ratio to the count named by ``per``.

    The rule is skipped when the ratio is undefined, e.g. the mean word length of a text with no words.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float = -math.inf
    at_most: float = math.inf

    def is_broken(self, counts: Column) -> Column:
        """Return whether a struct of counts violates the rule, or null if the rule doesn't apply."""
        value = (
            try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return ~value.between(self.at_least, self.at_most)


DEFAULT_RULES = (
    QualityRule("length", "n_words", at_least=20),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=0.4),
    QualityRule("digits", "n_digits", per="word_chars", at_most=0.4),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.3),
    QualityRule("doubled_words", "n_doubled_words", per="n_words", at_most=0.4),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it at each reference in a lambda."""
    return transform(array(value), body)[0]


def _index_range(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``. ``count`` must be positive."""
    return sequence(lit(0), count - 1)


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes equal windows adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        matches = F.filter(
            _index_range(size(ordered) - 1),
            lambda i: ordered[i]["window"] == ordered[i + 1]["window"],
        )
        return sort_array(
            flatten(
                transform(
                    matches, lambda i: array(ordered[i]["at"], ordered[i + 1]["at"])
                )
            )
        )

    def count_covered_words(starts: Column) -> Column:
        def add_coverage(acc: Column, i: Column) -> Column:
            return acc + least(starts[i + 1] - starts[i], lit(REPEAT_WINDOW))

        return aggregate(
            _index_range(size(starts) - 1), lit(REPEAT_WINDOW), add_coverage
        )

    ordered = sort_array(
        transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("at"))
        )
    )
    return _let(_let(ordered, find_duplicate_starts), count_covered_words)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    starts = _index_range(size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        starts,
        lambda i: concat_ws(
            " ", *(words[i + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    n_words = _let(
        windows,
        lambda ngrams: when(
            _count_duplicates(ngrams) > 0, _count_words_in_duplicate_windows(ngrams)
        ).otherwise(0),
    )
    return when(size(words) > REPEAT_WINDOW, n_words).otherwise(0)


def _text_stats(text: Column, lang: Column, words: Column, lines: Column) -> Column:
    def ends_with_ellipsis(line: Column) -> Column:
        return exists(
            lit(list(ELLIPSIS_ENDINGS)), lambda ending: rtrim(line).endswith(ending)
        )

    # Match the stop words of all languages so that a wrong language label doesn't get a text rejected.
    stop_words = sorted(
        {word for word_list in STOP_WORDS.values() for word in word_list.split()}
    )
    n_stop_words = size(F.filter(words, lambda word: lower(word).isin(stop_words)))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_stop_words": when(lang.isin(*STOP_WORDS), n_stop_words),
        "n_repeat_words": _count_repeated_words(words),
        "n_doubled_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_lines": size(lines),
        "n_dup_lines": _count_duplicates(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def quality_assessment(
    text: Column, lang: Column, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> Column:
    """Return a struct of the text's counts, the names of its ``broken_rules``, and ``kept`` (true if there are none).

    Lines are split on line feeds, and blank lines are ignored. ``n_dup_lines`` counts lines equal to an earlier line,
    and ``n_doubled_words`` counts words equal to the preceding word.
    ``n_stop_words`` is null if the language is null or has no stop word list, so no text is rejected for its language.
    """

    def apply_rules(counts: Column) -> Column:
        results = array(
            *(when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        violations = F.filter(results, isnotnull)
        return counts.withField("broken_rules", violations).withField(
            "kept", size(violations) == 0
        )

    text = coalesce(text, lit(""))
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = _let(
        split_words(text),
        lambda words: _let(
            non_blank_lines, lambda lines: _text_stats(text, lang, words, lines)
        ),
    )
    return _let(counts, apply_rules)


def assess_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``quality_assessment`` fields for its ``text`` and ``lang``.

    Rows are evaluated independently without a shuffle, so null and duplicate ids pass through.
    """
    return documents.select(
        "doc_id",
        inline_outer(array(quality_assessment(col("text"), col("lang"), rules))),
    )


def drop_low_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that violate no rule, with all columns unchanged."""
    return documents.filter(
        _let(
            quality_assessment(col("text"), col("lang"), rules),
            lambda result: result["kept"],
        )
    )
