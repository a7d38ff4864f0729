"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgepulse.llm.batches import to_numpy_mask
from forgepulse.llm.words import hash_strings, split_words

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()
# Units of length, mass, volume, time, currency, etc. Plurals formed with "s" also match.
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yd yard mi mile acre hectare
    mg g kg milligram gram kilogram kilo ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre pint quart gallon cup
    sec min hr h second minute hour day week month year
    cent dollar euro penny pence yen yuan rupee peso franc usd eur gbp
    percent degree celsius fahrenheit kelvin mph kph kmh watt kw volt joule calorie kb mb gb tb
""".split()
PLACEHOLDERS = ("", "<number>", "<unit>", "<name>")
NAME_PLACEHOLDER_HASH = hash_strings(pa.array(["<name>"]))[0]
# Scripts written without spaces, where each character is tokenised as a word.
UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class Templates:
    """Per-word arrays for a batch: value hash, template form hash and source text index."""

    values: np.ndarray
    forms: np.ndarray
    owners: np.ndarray


def canonicalise(texts: pa.Array) -> Templates:
    """Normalise words to lowercase alphanumerics and map numbers, units and names to placeholders.

    A number starts with a digit or is a number word. Any capitalised word that is not a number or
    unit is treated as a name, even at the start of a sentence, so a word's form never depends on
    its context.
    """
    words = split_words(texts)
    if pc.any(
        pc.match_substring_regex(words.vocabulary, UNSPACED_SCRIPT_PATTERN)
    ).as_py():
        words = split_words(
            pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
    stripped = pc.ascii_trim(words.vocabulary, ".,;:!?\"'()")
    has_non_alnum = pc.invert(pc.utf8_is_alnum(stripped))
    alnum_only = pc.replace_substring_regex(
        stripped.filter(has_non_alnum), r"[^\p{L}\p{N}]+", ""
    )
    stripped = pc.replace_with_mask(stripped, has_non_alnum, alnum_only)
    lowercased = pc.utf8_lower(stripped)
    first_char = pc.utf8_slice_codeunits(stripped, 0, 1)
    units = pa.array([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)])
    placeholder_masks = [
        to_numpy_mask(pc.utf8_is_numeric(first_char))
        | to_numpy_mask(pc.is_in(lowercased, pa.array(NUMBER_WORDS))),
        to_numpy_mask(pc.is_in(lowercased, units)),
        to_numpy_mask(pc.utf8_is_upper(first_char)),
    ]
    placeholder_ids = np.select(placeholder_masks, range(1, len(PLACEHOLDERS)))
    value_hashes = hash_strings(pc.replace_substring(lowercased, "ß", "ss"))
    form_hashes = np.where(
        placeholder_ids > 0,
        hash_strings(pa.array(PLACEHOLDERS))[placeholder_ids],
        value_hashes,
    )
    words = words.where(pc.binary_length(stripped).to_numpy() > 0)
    return Templates(value_hashes[words.codes], form_hashes[words.codes], words.owners)
