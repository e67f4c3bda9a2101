"""Text cleaning, keyword flags and title signals as native column expressions.

Everything here compiles into Spark's generated code: no Python runs per row.
Regular expressions use explicit Unicode classes (``\\p{L}``, ``\\p{N}``,
``\\p{M}``) so that Indic letters with vowel signs survive cleaning and whole
words match in every script.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The 32 ASCII punctuation characters deleted by the training cleaner
#: (the same set as Python's ``string.punctuation``; underscore included).
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: Any run of Unicode white space.
_WHITESPACE_RUN = r"(?U)\s+"

#: Characters the serving cleaner deletes: all but letters, numbers,
#: combining marks, underscore and white space, in any script.
_NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{N}\p{M}_\s]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze_spaces(c: Column | str) -> Column:
    """Collapse runs of Unicode white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), _WHITESPACE_RUN, " "))


def clean_training(c: Column | str) -> Column:
    """Training cleaner: null -> '', lower case, ASCII punctuation removed,
    white space collapsed and trimmed."""
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    return squeeze_spaces(F.translate(lowered, ASCII_PUNCTUATION, ""))


def clean_serving(c: Column | str) -> Column:
    """Serving cleaner: keeps letters, numbers, marks, underscore of any script."""
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    return squeeze_spaces(F.regexp_replace(lowered, _NOT_WORD_OR_SPACE, ""))


def tags_as_words(c: Column | str) -> Column:
    """Comma-joined tags with each comma turned into a space, so that
    neighbouring tags stay separate words after cleaning."""
    return F.regexp_replace(_col(c), ",", " ")


def combined_text(channel: Column, title: Column, description: Column, tags: Column) -> Column:
    """The single text the text model reads: channel, title, description and
    tags, joined by one space (parts are already cleaned, never null)."""
    return F.concat_ws(" ", channel, title, description, tags)


def word_set(cleaned: Column | str) -> Column:
    """Distinct space-separated words of a cleaned text; '' gives []."""
    return F.array_distinct(F.filter(F.split(_col(cleaned), " "), lambda w: w != F.lit("")))


def overlap_ratio(clean_title: Column | str, clean_description: Column | str) -> Column:
    """|T and D| / max(1, |T|) over the distinct words of title and description."""
    t = word_set(clean_title)
    d = word_set(clean_description)
    return (F.size(F.array_intersect(t, d)).cast("double")
            / F.greatest(F.size(t), F.lit(1)).cast("double"))


def has_digit(raw: Column | str) -> Column:
    """1 when the text holds any Unicode decimal digit (Devanagari too)."""
    return F.coalesce(_col(raw), F.lit("")).rlike(r"\p{Nd}").cast("int")


def has_char(raw: Column | str, ch: str) -> Column:
    """1 when the text holds the character ``ch``."""
    return F.coalesce(_col(raw), F.lit("")).contains(ch).cast("int")


def any_substring(text: Column, words: Iterable[str]) -> Column:
    """1 when any word occurs anywhere in ``text`` ('now' hits 'know')."""
    return _any_text(text, sorted(set(words))).cast("int")


def any_whole_word(text: Column, words: Iterable[str]) -> Column:
    """1 when some word, padded with spaces, occurs in the space-padded text.

    Multi-word entries ("just in") match as a phrase; script-neutral, so
    words holding combining marks match too.  Single words are looked up among
    those of the text, which is read once for all of them.
    """
    phrases = sorted({w for w in words if " " in w})
    single = sorted(set(words) - set(phrases))
    found = _any_text(F.concat(F.lit(" "), text, F.lit(" ")), [f" {w} " for w in phrases])
    if single:
        found = F.arrays_overlap(F.split(text, " "), F.array(*map(F.lit, single))) | found
    return found.cast("int")


def _any_text(text: Column, words: list[str]) -> Column:
    """Whether ``text`` holds any of the words, however many there are: they
    form a balanced tree, whose depth grows with the logarithm of their number."""
    terms = [text.contains(w) for w in words] or [F.lit(False)]
    while len(terms) > 1:
        terms = [a | b for a, b in zip(terms[::2], terms[1::2])] + terms[len(terms) // 2 * 2:]
    return terms[0]
