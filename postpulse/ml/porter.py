"""Porter's (1980) suffix-stripping stemmer, applied to token arrays as an Arrow-batched UDF.

The stemmer follows the algorithm as published (M. F. Porter, "An algorithm for suffix
stripping", Program 14(3), 1980). Characters other than a-z count as consonants, and
tokens of one or two characters are left alone. Stems are memoised per Python worker:
token frequencies are Zipfian, so almost every lookup after the first batch is a hit.
"""

from __future__ import annotations

import functools

VOWELS = frozenset("aeiou")


def _consonants(word: str) -> list[bool]:
    """Which letters are consonants; a y is one at the start and behind a vowel."""
    out: list[bool] = []
    for ch in word:
        out.append(not out or not out[-1] if ch == "y" else ch not in VOWELS)
    return out


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    letters = _consonants(stem)
    return sum(after and not before for before, after in zip(letters, letters[1:]))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _consonants(word)[-1]


def _cvc(word: str) -> bool:
    """Ends consonant-vowel-consonant, the last not w, x or y."""
    return _consonants(word)[-3:] == [True, False, True] and word[-1] not in "wxy"


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


# Step 2 and step 3 rules of the published algorithm: (suffix, replacement), applied
# when the stem before the suffix has measure > 0.
STEP2 = (("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
         ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
         ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
         ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
         ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"))
STEP3 = (("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
         ("ful", ""), ("ness", ""))
# Step 4 suffixes, removed when the stem before them has measure > 1
# ('ion' only after 's' or 't').
STEP4 = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
         "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize")


def _longest(w: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if w.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _replace_rules(w: str, rules) -> str:
    table = dict(rules)
    suffix = _longest(w, table)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    return stem + table[suffix] if _measure(stem) > 0 else w


def _step4(w: str) -> str:
    suffix = _longest(w, STEP4)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


@functools.lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    """The Porter stem of a lowercase token; tokens of one or two characters are kept."""
    if word is None or len(word) <= 2:
        return word
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_rules(w, STEP2)
    w = _replace_rules(w, STEP3)
    w = _step4(w)
    w = _step5(w)
    return w


def stem_tokens(tokens):
    if tokens is None:
        return None
    return [stem(t) for t in tokens]
