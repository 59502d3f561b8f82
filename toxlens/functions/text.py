"""Column builders for tokenization and per-comment text features.

All of these run inside the JVM as built-in or higher-order functions, so
they stay in whole-stage code generation and never leave for Python.

Semantics that define the features:

* Only U+0020 separates words; newlines, tabs and no-break spaces stay
  inside tokens. In the cleaned variants a hyphen also separates.
* The stop test happens before lower-casing, so 'The' survives as 'the'.
* Ratios are rounded half up from integer counts, exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation marks stripped from token ends.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Terms for TF-IDF: maximal runs of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Unicode White_Space characters, written out so the class means the same in
# every regex engine.
WHITESPACE_CLASS = (
    r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# Word-and-punctuation tokens: runs of word characters, or one other
# character that is not white space.
WORD_PUNCT_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_" + WHITESPACE_CLASS + "]"

UPPER_PATTERN = r"\p{Lu}"
LOWER_OR_TITLE_PATTERN = r"[\p{Ll}\p{Lt}]"

BLANK_TOKEN = "<blank>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_words(text: Column | str) -> Column:
    """Cut at every U+0020; empty tokens are kept, null stays null."""
    return F.split(_c(text), " ", -1)


def strip_punctuation(token: Column) -> Column:
    """Remove leading and trailing ASCII punctuation from one token."""
    return F.btrim(token, F.lit(ASCII_PUNCTUATION))


# Punctuation runs touching a token boundary (text start or end, or a space).
# \A and \z are absolute, so a token ending in a newline keeps its marks. A run
# is only tried from its first mark and never given back, so a text of marks
# takes time in proportion to its length.
_MARKS = "[" + "".join("\\" + ch for ch in ASCII_PUNCTUATION) + "]"
_EDGE_PUNCT = f"(?<=\\A| ){_MARKS}++|(?<!{_MARKS}){_MARKS}++(?= |\\z)"


def clean_tokens(text: Column | str) -> Column:
    """Hyphens to spaces, split on spaces, strip punctuation from token ends.

    Case and empty tokens are kept; the empty text gives ['']. The stripping
    is one regular-expression pass over the whole text, before the split,
    instead of a lambda per token.
    """
    spaced = F.translate(_c(text), "-", " ")
    return split_words(F.regexp_replace(spaced, F.lit(_EDGE_PUNCT), F.lit("")))


def _is_stop(token: Column, stop_words: list[str]) -> Column:
    return token.isin(stop_words)


def remove_stopwords(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word or empty, then lower-case the rest.

    The comparison is case-sensitive and precedes lower-casing. An empty stop
    list also turns lower-casing off, as a cleaner with no stop words keeps
    the tokens as they are.
    """
    stops = sorted(set(stop_words))
    if not stops:
        return _c(tokens)
    stops_and_empty = sorted(set(stops) | {""})
    kept = F.filter(_c(tokens), lambda t: ~_is_stop(t, stops_and_empty))
    return F.transform(kept, F.lower)


def lower_words(text: Column | str) -> Column:
    """Lower-cased words between spaces and hyphens, empty ones included."""
    return split_words(F.lower(F.translate(_c(text), "-", " ")))


def without_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop empty tokens and those equal to a stop word."""
    stops = sorted(set(stop_words) | {""})
    return F.filter(_c(tokens), lambda t: ~_is_stop(t, stops))


def clean_lowercase_first(text: Column | str, stop_words: Iterable[str]) -> Column:
    """The earlier cleaner: lower-case, split, drop stop words and empties,
    then strip punctuation, keeping tokens that become empty."""
    return F.transform(without_words(lower_words(text), stop_words), strip_punctuation)


def sequence_tokens(cleaned: Column | str) -> Column:
    """Stop-word-filtered tokens, with ['<blank>'] for empty or null lists."""
    c = _c(cleaned)
    return F.when(c.isNull() | (F.size(c) == 0),
                  F.array(F.lit(BLANK_TOKEN))).otherwise(c)


def word_punct_tokens(text: Column | str) -> Column:
    """Lower-cased runs of word characters and single punctuation marks."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(WORD_PUNCT_PATTERN), 0)


def tfidf_terms(text: Column | str) -> Column:
    """TF-IDF terms of a text: lower-cased runs of 2+ word characters."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(TERM_PATTERN), 0)


def ngrams(tokens: Column | str, n: int = 2) -> Column:
    """Contiguous n-grams joined by single spaces; [] under n tokens."""
    c = _c(tokens)
    grams = F.transform(F.sequence(F.lit(0), F.size(c) - n),
                        lambda i: F.array_join(F.slice(c, i + 1, n), " "))
    return (F.when(c.isNull(), F.lit(None))
            .when(F.size(c) < n, F.array().cast("array<string>"))
            .otherwise(grams))


def join_tokens(tokens: Column | str) -> Column:
    """Tokens joined by single spaces; null stays null."""
    return F.array_join(_c(tokens), " ")


def ratio_half_up(numerator: Column, denominator: Column, digits: int = 3) -> Column:
    """numerator / denominator rounded half up to ``digits`` decimals, exactly.

    Works on integer counts: floor((2*s*a + b) / (2*b)) / s with s = 10^digits,
    so ties are decided on integers rather than on binary doubles. A zero
    denominator gives 0.
    """
    scale = 10 ** digits
    num = numerator.cast("bigint") * (2 * scale) + denominator.cast("bigint")
    den = denominator.cast("bigint") * 2
    value = F.floor(num / den) / F.lit(float(scale))
    return F.when(denominator == 0, F.lit(0.0)).otherwise(value)


def num_exclam(text: Column | str) -> Column:
    """Number of U+0021 characters."""
    c = _c(text)
    return (F.length(c) - F.length(F.replace(c, F.lit("!"), F.lit("")))).cast("int")


def perc_upper(text: Column | str) -> Column:
    """Share of A-Z among all code points, to 3 decimals; empty text gives 0."""
    c = _c(text)
    uppers = F.length(c) - F.length(F.regexp_replace(c, F.lit("[A-Z]"), F.lit("")))
    return ratio_half_up(uppers, F.length(c))


def num_words(text: Column | str) -> Column:
    """Pieces when cut at every U+0020, empty pieces included."""
    return F.size(split_words(text)).cast("int")


def comment_length(text: Column | str) -> Column:
    """Number of code points."""
    return F.length(_c(text)).cast("int")


def perc_stopwords(words: Column, cleaned: Column) -> Column:
    """(words - size(cleaned)) / words, rounded half up to 3 decimals."""
    return ratio_half_up(words - F.size(cleaned), words)


def num_upper_words(text: Column | str) -> Column:
    """Words with an upper-case letter and no lower- or title-case letter."""
    words = split_words(text)
    upper = F.filter(words, lambda w: w.rlike(UPPER_PATTERN)
                     & ~w.rlike(LOWER_OR_TITLE_PATTERN))
    return F.size(upper).cast("int")
