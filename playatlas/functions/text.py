"""Review text tokenization for scripts with and without spaces between words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    when,
)

# Thai and Lao, Myanmar, Khmer, kana and CJK ideographs. Code point ranges match several times faster than script names.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"

ASCII_WORD_PATTERN = "[a-z0-9]+"
WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]+"
SYMBOL_PATTERN = r"\p{So}"
ISOLATED_CHAR_PATTERN = rf"(?<![{UNSPACED_SCRIPT_RANGES}])[{UNSPACED_SCRIPT_RANGES}](?![{UNSPACED_SCRIPT_RANGES}])"
CHAR_BIGRAM_PATTERN = rf"(?=([{UNSPACED_SCRIPT_RANGES}]{{2}}))"


def terms(text: Column) -> Column:
    """Tokenize text into lowercase words and emoji, using overlapping character bigrams for scripts without spaces.

    Null input returns an empty array.
    """
    lowered = lower(coalesce(text, lit("")))
    unicode_terms = concat(
        regexp_extract_all(
            lowered, lit(f"{WORD_PATTERN}|{SYMBOL_PATTERN}|{ISOLATED_CHAR_PATTERN}"), 0
        ),
        regexp_extract_all(lowered, lit(CHAR_BIGRAM_PATTERN), 1),
    )
    is_ascii = octet_length(lowered) == length(lowered)
    return when(
        is_ascii, regexp_extract_all(lowered, lit(ASCII_WORD_PATTERN), 0)
    ).otherwise(unicode_terms)
