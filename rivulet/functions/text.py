"""Text column expressions: tokenizers and string helpers.

All functions return Column expressions evaluated inside the JVM, so they
stay within whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters plus the information separators U+001C..U+001F:
# exactly the characters Python's str.split() treats as white space.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"

# Lower-cased runs of ASCII letters and apostrophes (the text-classification tokens).
LETTER_TOKEN_PATTERN = "[a-z']+"

TOKENIZER_MODES = ("whitespace", "single_space", "single_space_java", "ascii_whitespace")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text, mode: str = "whitespace") -> Column:
    """Split text into an array of words.

    Modes:
    - ``whitespace``: maximal runs of non-white-space characters, white space
      being Unicode White_Space plus U+001C..U+001F (Python ``str.split()``).
    - ``single_space``: split at every single space; empty tokens are kept
      (Python ``str.split(" ")``).
    - ``single_space_java``: split at every single space; trailing empty
      tokens are dropped (Java ``String.split(" ")``).
    - ``ascii_whitespace``: runs separated by space, tab, newline, carriage
      return or form feed (Java ``StringTokenizer``).
    Null text gives an empty array.
    """
    c = _col(text)
    if mode == "whitespace":
        arr = F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)
    elif mode == "single_space":
        arr = F.split(c, " ", -1)
    elif mode == "single_space_java":
        # Java drops trailing empty strings, and an all-empty result becomes [""]
        trimmed = F.regexp_replace(c, " +$", "")
        arr = F.when(trimmed == "", F.array(F.lit(""))).otherwise(F.split(trimmed, " ", -1))
    elif mode == "ascii_whitespace":
        arr = F.regexp_extract_all(c, F.lit(r"[^ \t\n\r\f]+"), 0)
    else:
        raise ValueError(f"unknown tokenizer mode {mode!r}; use one of {TOKENIZER_MODES}")
    return F.coalesce(arr, F.array().cast("array<string>"))


def letter_tokens(text) -> Column:
    """Lower-cased maximal runs of ASCII letters and apostrophes."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LETTER_TOKEN_PATTERN), 0)


def normalize_text(text) -> Column:
    """Lower-case and trim."""
    return F.trim(F.lower(_col(text)))


def pad_repeat(text, width: int = 2, times=1) -> Column:
    """Left-pad with '0' to ``width`` without ever shortening, then repeat.

    ``lpad`` alone would cut '123' to '12' for width 2, so the pad width is
    the larger of ``width`` and the input length.
    """
    c = _col(text)
    padded = F.lpad(c, F.greatest(F.lit(width), F.length(c)), "0")
    t = times if isinstance(times, Column) else F.lit(times)
    return F.repeat(padded, t)


def concat_columns(cols, sep: str = "") -> Column:
    """Concatenate string columns with a separator; null if any input is null."""
    parts = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def split_column(col, sep: str | None = None, element_type: str = "string") -> Column:
    """Split by a literal delimiter, or into characters when ``sep`` is None.

    Elements are converted with ``try_cast`` so a bad element becomes null.
    """
    c = _col(col)
    if sep is None:
        arr = F.filter(F.split(c, ""), lambda x: x != "")
    else:
        arr = F.split(c, re.escape(sep), -1)
    if element_type == "string":
        return arr
    return F.transform(arr, lambda x: x.try_cast(element_type))


# Spark's default English stop-word list (StopWordsRemover "english"), 181 words in its order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers "
    "herself it its itself they them their theirs themselves what which who whom this that these those am is "
    "are was were be been being have has had having do does did doing a an the and but if or because as until "
    "while of at by for with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how all any both each few "
    "more most other some such no nor not only own same so than too very s t can will just don should now i'll "
    "you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're "
    "they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't "
    "won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's "
    "there's what's when's where's who's why's would"
).split()


def remove_stop_words(tokens, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, t))


def ngrams(tokens, n: int = 2) -> Column:
    """Consecutive ``n``-token sequences joined by one space."""
    t = _col(tokens)
    idx = F.sequence(F.lit(0), F.size(t) - n)
    grams = F.transform(idx, lambda i: F.array_join(F.slice(t, i + 1, n), " "))
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))
