"""Text cleaning as native column expressions (JVM regexes, whole-stage codegen).

Two cleaners exist on purpose. The live cleaner, used for word counts on the stream,
removes mentions, links, hash signs and the retweet marker, and keeps emoji and
whitespace. The training cleaner, used on the labelled corpus, keeps the retweet
marker but collapses whitespace and deletes emoji.

All patterns use explicit character classes so that Spark (Java regex) and DuckDB
(RE2) agree character for character; they are exported for use in SQL.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: the characters Python's str.isspace accepts, that is U+0009..U+000D,
# U+001C..U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITESPACE_CLASS = (r"\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# A mention: an at sign and a run of ASCII letters and digits.
MENTION_PATTERN = r"@[A-Za-z0-9]+"

# A link, or a leftover at-sign run: a marker and everything up to the next whitespace.
URL_PATTERN = r"(?:@|htt://|https?://|www)[^" + WHITESPACE_CLASS + r"]+"

WHITESPACE_RUN = "[" + WHITESPACE_CLASS + "]+"
EDGE_WHITESPACE = "^[" + WHITESPACE_CLASS + "]+|[" + WHITESPACE_CLASS + "]+$"


def _ranges(code_points: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for cp in code_points:
        if out and out[-1][1] == cp - 1:
            out[-1] = (out[-1][0], cp)
        else:
            out.append((cp, cp))
    return out


@functools.lru_cache(maxsize=1)
def emoji_code_points() -> tuple[int, ...]:
    """The code points whose Unicode property Emoji is Yes.

    Derived from the Unicode property itself (``regex`` module), restricted to the
    code points assigned in the Unicode version of this Python (15.x), and without
    the ASCII digits, '#' and '*', which carry the property but are ordinary text.
    Variation selectors and the zero-width joiner do not carry it and are kept.
    """
    import regex

    every = "".join(chr(cp) for cp in range(0x80, 0x110000) if not 0xD800 <= cp <= 0xDFFF)
    return tuple(ord(ch) for ch in regex.findall(r"\p{Emoji}", every)
                 if unicodedata.category(ch) != "Cn")


def emoji_class() -> str:
    """Regex class body of the emoji code points, as ranges (used by the SQL form)."""
    parts = []
    for lo, hi in _ranges(list(emoji_code_points())):
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


def emoji_pattern() -> str:
    return "[" + emoji_class() + "]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_mentions(text: Column | str) -> Column:
    """Delete '@' plus ASCII letters and digits; '@john_doe' leaves '_doe'."""
    return F.regexp_replace(_col(text), MENTION_PATTERN, "")


def strip_urls(text: Column | str) -> Column:
    """Delete links and at-sign runs up to the next whitespace (markers are unanchored)."""
    return F.regexp_replace(_col(text), URL_PATTERN, "")


def unmark_hashtags(text: Column | str) -> Column:
    """Delete '#' and turn '_' into a space."""
    return F.translate(_col(text), "_#", " ")


def strip_retweet_marker(text: Column | str) -> Column:
    """Delete every 'RT' in one left-to-right pass, wherever it stands."""
    return F.replace(_col(text), F.lit("RT"), F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim whitespace and shrink each inner whitespace run to one space."""
    trimmed = F.regexp_replace(_col(text), EDGE_WHITESPACE, "")
    return F.regexp_replace(trimmed, WHITESPACE_RUN, " ")


def strip_emoji(text: Column | str) -> Column:
    """Delete emoji one code point at a time; surrounding spaces stay.

    ``translate`` deletes every listed code point with one hash lookup per character,
    where a regex class of some 400 ranges would test each character against the list.
    """
    return F.translate(_col(text), "".join(map(chr, emoji_code_points())), "")


def clean_live_text(text: Column | str) -> Column:
    """The stream cleaner: mentions, links, hash signs, then the retweet marker."""
    return strip_retweet_marker(unmark_hashtags(strip_urls(strip_mentions(text))))


def clean_training_text(text: Column | str) -> Column:
    """The corpus cleaner: mentions, links, whitespace, emoji, then hash signs."""
    return unmark_hashtags(strip_emoji(collapse_whitespace(strip_urls(strip_mentions(text)))))


def split_words(text: Column | str) -> Column:
    """Split on U+0020 only, keeping empty words; '' gives one empty word, null gives null."""
    t = _col(text)
    return F.when(t == "", F.array(F.lit(""))).otherwise(F.split(t, " ", -1))


def text_length(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(text))


def whitespace_tokens(text: Column | str, lowercase: bool = False) -> Column:
    """Non-empty pieces between whitespace runs, optionally lowercased."""
    t = _col(text)
    if lowercase:
        t = F.lower(t)
    pieces = F.split(t, WHITESPACE_RUN, -1)
    return F.filter(pieces, lambda p: p != "")
