"""English stemming by the Snowball "english" (Porter2) algorithm.

Written from the published description of the algorithm (Porter, *Snowball:
A language for stemming algorithms*, 2001, English stemmer page). It is a
per-word helper: the corpus job applies it once per *distinct* token through
a vectorised pandas UDF and joins the stems back, so the Python work grows
with the vocabulary, not with the corpus.

The module has no dependencies beyond the standard library, so it is shipped
to Python workers by value with the UDF (see ``quarry.operators.text``).
"""

from __future__ import annotations

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = frozenset("cdeghkmnrt")

# Words with irregular stems, handled before any rule applies.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left unchanged once step 1a has run.
AFTER_STEP_1A = frozenset(["inning", "outing", "canning", "herring", "earring",
                           "proceed", "exceed", "succeed"])
# Prefixes after which region R1 starts, instead of the usual rule.
R1_PREFIXES = ("gener", "commun", "arsen")

STEP2 = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
    ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
)
STEP3 = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)
STEP4 = ("ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti",
         "ous", "ive", "ize", "ion", "al", "er", "ic")


def _is_vowel(word: str, i: int) -> bool:
    return word[i] in VOWELS


def _region_start(word: str, start: int) -> int:
    """Index after the first non-vowel that follows a vowel, searching from ``start``."""
    for i in range(start + 1, len(word)):
        if not _is_vowel(word, i) and _is_vowel(word, i - 1):
            return i + 1
    return len(word)


def _short_syllable_at_end(word: str) -> bool:
    """Does ``word`` end in a short syllable?

    Either non-vowel, vowel, non-vowel other than w, x or Y; or a vowel at the
    start of the word followed by a non-vowel.
    """
    n = len(word)
    if n >= 3:
        return (not _is_vowel(word, n - 3) and _is_vowel(word, n - 2)
                and not _is_vowel(word, n - 1) and word[n - 1] not in "wxY")
    return n == 2 and _is_vowel(word, 0) and not _is_vowel(word, 1)


def _mark_ys(word: str) -> str:
    chars = list(word)
    if chars and chars[0] == "y":
        chars[0] = "Y"
    for i in range(1, len(chars)):
        if chars[i] == "y" and chars[i - 1] in VOWELS:
            chars[i] = "Y"
    return "".join(chars)


def _longest_suffix(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _step1a(word: str) -> str:
    suffix = _longest_suffix(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix == "sses":
        return word[:-2]
    if suffix in ("ied", "ies"):
        return word[:-3] + ("i" if len(word) > 4 else "ie")
    if suffix == "s":
        stem = word[:-1]
        if any(c in VOWELS for c in stem[:-1]):
            return stem
    return word


def _step1b(word: str, r1: int) -> str:
    suffix = _longest_suffix(word, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if suffix is None:
        return word
    if suffix in ("eed", "eedly"):
        if len(word) - len(suffix) >= r1:
            return word[: -len(suffix)] + "ee"
        return word
    stem = word[: -len(suffix)]
    if not any(c in VOWELS for c in stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem.endswith(DOUBLES):
        return stem[:-1]
    if r1 >= len(stem) and _short_syllable_at_end(stem):
        return stem + "e"
    return stem


def _step1c(word: str) -> str:
    if len(word) > 2 and word[-1] in "yY" and not _is_vowel(word, len(word) - 2):
        return word[:-1] + "i"
    return word


def _step2(word: str, r1: int) -> str:
    suffix = _longest_suffix(word, [s for s, _ in STEP2])
    if suffix is None or len(word) - len(suffix) < r1:
        return word
    stem = word[: -len(suffix)]
    if suffix == "ogi":
        return stem + "og" if stem.endswith("l") else word
    if suffix == "li":
        return stem if stem and stem[-1] in LI_ENDINGS else word
    return stem + dict(STEP2)[suffix]


def _step3(word: str, r1: int, r2: int) -> str:
    suffix = _longest_suffix(word, [s for s, _ in STEP3])
    if suffix is None or len(word) - len(suffix) < r1:
        return word
    if suffix == "ative" and len(word) - len(suffix) < r2:
        return word
    return word[: -len(suffix)] + dict(STEP3)[suffix]


def _step4(word: str, r2: int) -> str:
    suffix = _longest_suffix(word, STEP4)
    if suffix is None or len(word) - len(suffix) < r2:
        return word
    stem = word[: -len(suffix)]
    if suffix == "ion":
        return stem if stem.endswith(("s", "t")) else word
    return stem


def _step5(word: str, r1: int, r2: int) -> str:
    if word.endswith("e"):
        stem = word[:-1]
        if len(stem) >= r2 or (len(stem) >= r1 and not _short_syllable_at_end(stem)):
            return stem
    elif word.endswith("l") and len(word) - 1 >= r2 and word[:-1].endswith("l"):
        return word[:-1]
    return word


def stem(word: str) -> str:
    """The Porter2 stem of a lower-case word; words of one or two letters are kept."""
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    if len(word) <= 2:
        return word
    if word.startswith("'"):
        word = word[1:]
    word = _mark_ys(word)
    prefix = next((p for p in R1_PREFIXES if word.startswith(p)), None)
    r1 = len(prefix) if prefix else _region_start(word, 0)
    r2 = _region_start(word, r1) if r1 < len(word) else len(word)

    for suffix in ("'s'", "'s", "'"):
        if word.endswith(suffix):
            word = word[: -len(suffix)]
            break
    word = _step1a(word)
    if word in AFTER_STEP_1A:
        return word
    word = _step1b(word, r1)
    word = _step1c(word)
    word = _step2(word, r1)
    word = _step3(word, r1, r2)
    word = _step4(word, r2)
    word = _step5(word, r1, r2)
    return word.replace("Y", "y")


def stem_series(words):
    """Stem every word of a pandas Series (the body of the stemming pandas UDF)."""
    return words.map(stem)
