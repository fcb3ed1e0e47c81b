"""Column expressions for normalising and comparing customer names."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions import ColumnOrName

# Latin transliterations of Russian and Ukrainian letters.
_CYRILLIC_TO_LATIN = (
    "а=a б=b в=v г=g ґ=g д=d е=e ё=e є=ye ж=zh з=z и=i і=i ї=yi й=y к=k л=l м=m н=n о=o п=p р=r "
    "с=s т=t у=u ф=f х=kh ц=ts ч=ch ш=sh щ=shch ъ= ы=y ь= э=e ю=yu я=ya"
)

# ASCII equivalents of Latin letters that Unicode does not decompose into a base and an accent.
_NON_DECOMPOSABLE_TO_LATIN = "æ=ae đ=d ð=d ı=i ł=l ø=o œ=oe ß=ss þ=th"

_ACCENTED_TO_BASE = {
    letter: decomposed[0]
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}
_TRANSLITERATIONS = _ACCENTED_TO_BASE | dict(
    pair.split("=")
    for pair in f"{_CYRILLIC_TO_LATIN} {_NON_DECOMPOSABLE_TO_LATIN}".split()
)


def normalise_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces. Accents are preserved."""
    return F.regexp_replace(F.trim(F.lower(name)), " {2,}", " ")


def tokenise_name(name: ColumnOrName) -> Column:
    """Split a name into lowercase words transliterated to Latin, without accents or punctuation."""
    single_char_map = {
        letter: latin for letter, latin in _TRANSLITERATIONS.items() if len(latin) == 1
    }
    text = F.translate(
        F.lower(name), "".join(single_char_map), "".join(single_char_map.values())
    )
    for letter, latin in _TRANSLITERATIONS.items():
        if letter not in single_char_map:
            text = F.replace(text, F.lit(letter), F.lit(latin))
    text = F.regexp_replace(text, r"[\p{M}'’]", "")
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def delete_char_at(text: ColumnOrName, position: Column) -> Column:
    """Delete the character at the 1-based ``position``. Position 0 leaves the string unchanged."""
    return F.overlay(text, F.lit(""), F.greatest(position, F.lit(1)), F.sign(position))


def strip_common_affixes(first: Column, second: Column) -> Column:
    """Return a struct of both strings with their common prefix and suffix removed.

    This preserves their edit distance, which takes quadratic time to compute. Finding the affixes
    by binary search is near-linear, so long strings that differ in one place are cheap to compare.
    """
    min_len = F.least(F.length(first), F.length(second))

    def find_affix_length(get_affix: Callable[[Column, Column], Column]) -> Column:
        def extend_match(length: Column, bit: Column) -> Column:
            next_len = length + F.pow(F.lit(2), bit).cast("int")
            is_match = (next_len <= min_len) & (
                get_affix(first, next_len) == get_affix(second, next_len)
            )
            return F.when(is_match, next_len).otherwise(length)

        return F.aggregate(
            F.sequence(F.floor(F.log2(min_len + 1)), F.lit(0)), F.lit(0), extend_match
        )

    def strip_affixes(affix_lengths: Column) -> Column:
        prefix_len = affix_lengths[0]
        stripped_len = F.least(affix_lengths[0] + affix_lengths[1], min_len)
        substrings = (
            F.substring(text, prefix_len + 1, F.length(text) - stripped_len)
            for text in (first, second)
        )
        return F.struct(
            *(
                substring.alias(name)
                for substring, name in zip(substrings, ("one", "other"))
            )
        )

    # Wrap the two lengths in a single-element array so they are evaluated only once.
    return F.transform(
        F.array(F.array(find_affix_length(F.left), find_affix_length(F.right))),
        strip_affixes,
    )[0]
