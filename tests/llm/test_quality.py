import random
import re
from collections import Counter

import pyarrow.parquet as pq

from playatlas.llm import queries
from playatlas.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_corpus_df,
    numbered,
    get_physical_plan,
    generate_prose,
    read_sample_rows,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_prose(random.Random(14), 100)


def counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(15)
    fragments = ["a ", "a ", "b ", "a\n", " \n", "#\r\n"]
    texts = [
        "".join(rng.choices(fragments[: 2 + n % 5], k=rng.randrange(70)))
        for n in range(300)
    ]
    rows = [
        *numbered([*texts, *EDGE_CASE_TEXTS, "a " * 8, "a " * 9]),
        (None, "no id"),
        (None, "no id"),
    ]
    assessed = assess_quality(make_corpus_df(spark, rows))
    assert to_multiset(assessed.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (doc_id, *counts(text)) for doc_id, text in rows
    )
    assert not re.search("Exchange|Python|Pandas|Arrow", get_physical_plan(assessed))


def test_each_rule_rejects_only_violating_documents(spark):
    def format_lines(template):
        return [
            template.format(" ".join(CLEAN_TEXT[start : start + 10]))
            for start in range(0, 100, 10)
        ]

    cases = [
        ([], CLEAN_TEXT),
        ([], CLEAN_TEXT[:20]),
        (["length"], CLEAN_TEXT[:19]),
        (["word_length"], [word if word == "the" else word * 3 for word in CLEAN_TEXT]),
        ([], [*CLEAN_TEXT[:90], *"#*$%&|<>#*"]),
        (["symbols"], [*CLEAN_TEXT[:89], *"#*$%&|<>#*$"]),
        (["capitals"], [word.upper() for word in CLEAN_TEXT]),
        (
            ["digits"],
            [
                word if word == "the" else f"{n}0000"
                for n, word in enumerate(CLEAN_TEXT)
            ],
        ),
        (["stop_words"], [word for word in CLEAN_TEXT if word != "the"]),
        ([], CLEAN_TEXT[:85] + CLEAN_TEXT[:15]),
        (["repeated_words"], CLEAN_TEXT[:84] + CLEAN_TEXT[:16]),
        (["doubled_words"], [word for word in CLEAN_TEXT[:10] for _ in range(5)]),
        (["repeated_lines"], [*CLEAN_TEXT, "\nmenu" * 5]),
        (["bullet_lines"], format_lines("- {}\n")),
        (["ellipsis_lines"], format_lines("{}... \n")),
    ]
    documents = make_corpus_df(
        spark, [(n, " ".join(text)) for n, (_, text) in enumerate(cases)]
    )
    assert [
        row.broken_rules for row in sorted(assess_quality(documents).collect())
    ] == [rules for rules, _ in cases]
    assert to_multiset(drop_low_quality(documents)) == to_multiset(
        row for row in documents.collect() if not cases[row.doc_id][0]
    )


def test_stop_word_rule_skips_languages_without_stop_word_list(spark):
    text = " ".join(word for word in CLEAN_TEXT if word != "the")
    documents = make_corpus_df(
        spark,
        [
            (1, text, "en", None),
            (2, text, "fi", None),
            (3, text, None, None),
            (4, None),
        ],
    )
    assert sorted(row.doc_id for row in drop_low_quality(documents).collect()) == [2, 3]


def test_custom_rules_override_defaults(spark):
    documents = make_corpus_df(spark, [(1, "a\nb"), (2, "a b")])
    rules = [QualityRule("short_lines", "n_words", per="n_lines", at_least=2)]
    assert [row.doc_id for row in drop_low_quality(documents, rules).collect()] == [2]
    assert drop_low_quality(documents, []).count() == 2


def test_sample_verdicts_match_quality_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in read_sample_rows(sample_dir):
        row, expected = verdicts[doc_id], counts(text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected
        assert row.base_failed == (
            expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        )
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labeled_verdicts = [
        (verdicts[label["doc_id"]], label["quality"]) for label in labels
    ]
    matches = [
        row.kept == bool(quality)
        for row, quality in labeled_verdicts
        if not row.base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
