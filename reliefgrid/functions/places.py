"""Normalize manually entered place names to the canonical form used by the gazetteer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reliefgrid.functions.reuse import built_once, evaluate_once
from reliefgrid.functions.text import strip

# Text omitted from gazetteer names: parenthetical remarks, administrative terms and punctuation.
# Order matters, because removing one pattern can create a match for a later one.
_NOISE_PATTERNS = (
    r"\([^\n]*\)",
    "city of",
    "city",
    r"brgy[^\n]",
    "barangay",
    "region",
    "province of",
    "municipality of",
    "[-*,.]",
)

# Roman numerals that the gazetteer stores as digits.
_ROMAN_NUMERALS = (
    "i",
    "ii",
    "iii",
    "iv",
    "v",
    "vi",
    "vii",
    "viii",
    "ix",
    "x",
    "xi",
    "xii",
    "xiii",
)
_NUMERAL_PATTERN = r"(?U)\s{}(?:\s|\z)"

# Abbreviated saint titles and their expansions.
_SAINT_ABBREVIATIONS = {"sta": "santa", "st": "san"}


def _call_icu(class_name: str, method: str, text: Column) -> Column:
    """Call Spark's bundled ICU library for Unicode operations with no built-in SQL function."""
    return F.java_method(
        F.lit(f"com.ibm.icu.{class_name}"), F.lit(method), text, F.lit(True)
    )


def _apply_replacements(text: Column, rules: list[tuple[str, str]]) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _replace_roman_numerals(text: Column) -> Column:
    rules = [
        (_NUMERAL_PATTERN.format(numeral), f" {value}")
        for value, numeral in enumerate(_ROMAN_NUMERALS, 1)
    ]
    return F.when(
        text.rlike(_NUMERAL_PATTERN.format("[ivx]+")), _apply_replacements(text, rules)
    ).otherwise(text)


@built_once
def clean_place_name(column: str, expand_saints: bool = False) -> Column:
    """Normalize a place name, e.g. 'City of Las Piñas (Capital)' to 'las pinas'.

    Null becomes an empty string. The rules match those used to clean the gazetteer, including
    their quirks: noise words are also removed inside other words, and replacing a Roman numeral
    consumes the space after it.
    """
    saint_rules = [
        (rf"(?<![\p{{L}}\p{{N}}]){abbr}\.", full)
        for abbr, full in _SAINT_ABBREVIATIONS.items()
    ]
    noise_rules = [(pattern, "") for pattern in _NOISE_PATTERNS]
    casefolded = _call_icu("lang.UCharacter", "foldCase", F.coalesce(column, F.lit("")))
    cleaned = _apply_replacements(
        casefolded, saint_rules + noise_rules if expand_saints else noise_rules
    )
    unaccented = F.regexp_replace(
        _call_icu("text.Normalizer", "decompose", cleaned), r"\p{M}", ""
    )
    return strip(evaluate_once(unaccented, _replace_roman_numerals))


def normalize_for_scoring(name: Column) -> Column:
    """Lowercase a place name, replace non-alphanumeric characters with spaces, and trim it."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", " "))
