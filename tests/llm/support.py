"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "kept bucket record document weight hash component domain epoch n_tokens n_words marks row seed".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    " one\ttwo\n",
    "non breaking and\x1fother\x85gaps stay\x00inside",
    "ÉCOLE école Straße İstanbul 漢字 🙂🙂",
    "12 34 -- 56 !!",
    "x" * 30_000,
    "again " * 3000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_prose(rng, n_words, vocabulary=5000):
    """Generate a list of random pseudo-words of a few syllables, with "the" as every fourth word."""

    def make_word(word_id):
        return "".join(
            "ba de fi go hu ka le mi no pu".split()[int(digit)]
            for digit in str(word_id)
        )

    return [
        make_word(rng.randrange(vocabulary)) if position % 4 else "the"
        for position in range(n_words)
    ]


def apply_random_edits(rng, words, n_edits):
    edited_words = list(words)
    for position in rng.sample(range(len(edited_words)), n_edits):
        edited_words[position] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(edited_words)


def numbered(texts, seed=0):
    """Return ``(doc_id, text)`` rows with unique random ids, including negative values and values beyond 32 bits."""
    ids = random.Random(seed).sample(range(-len(texts), len(texts)), len(texts))
    return [(doc_id * 3_000_000_019, text) for doc_id, text in zip(ids, texts)]


def make_corpus_df(spark, rows, n_partitions=3):
    """Build a documents DataFrame with all ``CONFLICTING_COLUMNS`` added. Rows may omit both lang and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    documents = spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, n_partitions), DOCUMENT_SCHEMA
    )
    return documents.selectExpr(
        "*",
        *(f"concat('{name} of ', doc_id) AS {name}" for name in CONFLICTING_COLUMNS),
    )


def read_sample_rows(data_dir, *columns):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_components(rows, shingle_size, threshold):
    """Map each document id to the smallest id in its connected component of the Jaccard similarity graph."""
    threshold = Fraction(str(threshold))
    labels = {doc_id: doc_id for doc_id, _ in rows}
    shingle_sets = [
        (doc_id, doc_shingles)
        for doc_id, text in rows
        if doc_id is not None and (doc_shingles := shingles(text, shingle_size))
    ]
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if (
            0.5 < len(left_set) / len(right_set) < 2
            and labels[left_id] != labels[right_id]
        ):
            n_shared = len(left_set & right_set)
            if (
                n_shared
                and Fraction(n_shared, len(left_set) + len(right_set) - n_shared)
                >= threshold
            ):
                min_label, max_label = sorted([labels[left_id], labels[right_id]])
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return labels
