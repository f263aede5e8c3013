"""Porter stemmer (M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980)."""

from collections.abc import Mapping

# Suffix rules from the paper, mapping each suffix to its replacement.
STEP_1A = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = dict.fromkeys(
    (
        "al",
        "ance",
        "ence",
        "er",
        "ic",
        "able",
        "ible",
        "ant",
        "ement",
        "ment",
        "ent",
        "ion",
        "ou",
        "ism",
        "ate",
        "iti",
        "ous",
        "ive",
        "ize",
    ),
    "",
)


def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    word = _strip_participle(_replace_suffix(word, STEP_1A, min_measure=0))
    if word.endswith("y") and "v" in _shape(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, STEP_2, min_measure=1)
    word = _replace_suffix(word, STEP_3, min_measure=1)
    if word.endswith(("sion", "tion")) or not word.endswith("ion"):
        word = _replace_suffix(word, STEP_4, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short_word(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _shape(word: str) -> str:
    """Map each letter to "c" (consonant) or "v" (vowel); "y" is a vowel after a consonant."""
    shape = []
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and shape[-1:] == ["c"])
        shape.append("v" if is_vowel else "c")
    return "".join(shape)


def _measure(word: str) -> int:
    return _shape(word).count("vc")


def _is_short_word(word: str) -> bool:
    """Check for a single syllable ending in consonant-vowel-consonant, as in "hop" or "fil"."""
    return (
        _measure(word) == 1 and _shape(word).endswith("cvc") and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: Mapping[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the stem's measure is at least `min_measure`."""
    suffix = max(filter(word.endswith, rules), key=len, default=None)
    if suffix is None or _measure(word.removesuffix(suffix)) < min_measure:
        return word
    return word.removesuffix(suffix) + rules[suffix]


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, min_measure=1)
    base = _replace_suffix(word, {"ed": "", "ing": ""}, min_measure=0)
    if base == word or "v" not in _shape(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(base[-1] * 2) and _shape(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short_word(base) else base
