"""Text expressions: cleaning, tokenising, and the LCS similarity of short names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English stop words (the common NLTK list), lower case.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "you're", "you've", "you'll",
    "you'd", "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "she's",
    "her", "hers", "herself", "it", "it's", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "that'll", "these", "those", "am",
    "is", "are", "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does",
    "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until", "while",
    "of", "at", "by", "for", "with", "about", "against", "between", "into", "through", "during",
    "before", "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not", "only",
    "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "don't",
    "should", "should've", "now", "d", "ll", "m", "o", "re", "ve", "y", "ain", "aren", "aren't",
    "couldn", "couldn't", "didn", "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't",
    "haven", "haven't", "isn", "isn't", "ma", "mightn", "mightn't", "mustn", "mustn't", "needn",
    "needn't", "shan", "shan't", "shouldn", "shouldn't", "wasn", "wasn't", "weren", "weren't", "won",
    "won't", "wouldn", "wouldn't",
]

# ASCII punctuation removed by the tokenizer: every ASCII punctuation mark except the two quotes,
# plus the en dash.
DELETED_PUNCTUATION = "!#$%&()*+,-./:;<=>?@[\\]^_`{|}~" + "–"

# Python's notion of white space: Unicode white space plus the ASCII separators 0x1c-0x1f.
WHITESPACE_RE = "(?U)[\\s\\x1c-\\x1f]+"


def col_of(c):
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Newlines become spaces, then every '[...]' note is removed (shortest match first)."""
    x = F.regexp_replace(col_of(c), "\n", " ")
    return F.regexp_replace(x, "(?s)\\[.*?\\]", "")


def strip_ws(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), "^(?U)[\\s\\x1c-\\x1f]+|(?U)[\\s\\x1c-\\x1f]+$", "")


def tokenize(c: Column | str, stop_words: list[str] | None = None) -> Column:
    """Delete listed punctuation, zero-width space to space, lower-case, split on white space, drop stop words."""
    stop = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    x = F.translate(col_of(c), DELETED_PUNCTUATION, "")
    x = F.lower(F.regexp_replace(x, "​", " "))
    words = F.split(strip_ws(x), WHITESPACE_RE)
    return F.filter(words, lambda w: (w != "") & ~w.isin(stop) if stop else w != "")


def word_tokens(c: Column | str, stop_words: list[str] | None = None) -> Column:
    """Lower-case runs of two or more word characters, stop words removed."""
    stop = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    toks = F.regexp_extract_all(F.lower(col_of(c)), F.lit("(?U)\\b\\w\\w+\\b"), 0)
    return F.filter(toks, lambda w: ~w.isin(stop)) if stop else toks


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over the characters of ``a``."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


@F.pandas_udf(T.DoubleType())
def lcs_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """2 * LCS(a, b) / (len a + len b); 1 for two empty names; NULL when either is NULL."""
    out = []
    for x, y in zip(a, b):
        if x is None or y is None:
            out.append(None)
        elif not x and not y:
            out.append(1.0)
        else:
            out.append(2.0 * lcs_length(x, y) / (len(x) + len(y)))
    return pd.Series(out, dtype="float64")


def contains_either(a: Column | str, b: Column | str) -> Column:
    la, lb = F.lower(col_of(a)), F.lower(col_of(b))
    return F.contains(la, lb) | F.contains(lb, la)
