"""Normalise texts into templates: lowercase words without punctuation, and typed slots for numbers, names and units."""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalstream.llm.batches import (
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    window_hashes,
    split_words,
)

# A token is a hash of its word, with its kind in the lowest bits.
LITERAL, NUMBER, NAME, UNIT = range(4)
KIND_MASK = 3

# English numerals and units.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
UNIT_SYMBOLS = "$ € £ ¥ % °c °f mm cm m km ft yd mi mg g kg oz lb lbs ml l gal sec min hr hrs mph kph km/h".split()
UNIT_NAMES = (
    "millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare milligram gram "
    "kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon second minute hour day "
    "week month year cent dollar euro rupee degree"
).split()
IRREGULAR_UNIT_NAMES = "inch inches foot feet percent yen".split()
UNITS = [
    *UNIT_SYMBOLS,
    *UNIT_NAMES,
    *(f"{name}s" for name in UNIT_NAMES),
    *IRREGULAR_UNIT_NAMES,
]

# Pronouns change along with names, so they all map to the same token.
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

# Words that are capitalised because they start a sentence, and should not be treated as names.
SENTENCE_STARTERS = (
    "after all an and are as at before but by calculate can choose compute did do does during each every explain find "
    "for from given how if in is it its let no not now of on or she so solve some suppose that the then there these "
    "this those to was we were what when where which while who whose why will with would you"
).split()

# A passage with fewer literal tokens is too generic as a template, so its slot values must match as well.
MIN_LITERALS = 4

_PUNCTUATION = string.punctuation.replace("$", "").replace("%", "") + "¡¿«»‘’‚“”„–—…"
_QUANTITY = re.compile(r"([$€£¥]?)(\d++(?:[.,:/]\d++)*+)(?:st|nd|rd|th)?(\D{0,4})")


class TokenizedTemplates(NamedTuple):
    """The concatenated tokens of a batch of texts, and the offset of each text."""

    tokens: np.ndarray
    offsets: np.ndarray

    def window_keys(self, width: int) -> np.ndarray:
        """Hash every window of ``width`` tokens, ignoring slot values if it has at least ``MIN_LITERALS`` literals."""
        kinds = self.tokens & np.uint64(KIND_MASK)
        keys = window_hashes(np.where(kinds, kinds, self.tokens), width)
        cumulative_literals = lengths_to_offsets(kinds == LITERAL)
        sparse_starts = np.flatnonzero(
            cumulative_literals[width:] - cumulative_literals[: len(keys)]
            < MIN_LITERALS
        )
        keys[sparse_starts] = window_hashes(self.windows(sparse_starts, width), width)[
            ::width
        ]
        return keys.view(np.int64)

    def sparse_keys(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, start and end of each run of ``MIN_LITERALS`` literals spanning over ``width`` tokens."""
        literal_positions = np.flatnonzero(
            self.tokens & np.uint64(KIND_MASK) == LITERAL
        )
        last_positions = literal_positions[MIN_LITERALS - 1 :]
        positions = literal_positions[
            np.flatnonzero(
                last_positions - literal_positions[: len(last_positions)] >= width
            )[:, None]
            + np.arange(MIN_LITERALS)
        ]
        positional_hashes = combine_hashes(
            self.tokens[positions], (positions - positions[:, :1]).astype(np.uint64)
        )
        keys = window_hashes(positional_hashes.ravel(), MIN_LITERALS)[::MIN_LITERALS]
        return keys.view(np.int64), positions[:, 0], positions[:, -1] + 1

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the tokens of the windows at ``starts`` as a flat array."""
        return self.tokens[starts[:, None] + np.arange(width)].ravel()


def build_templates(texts: pa.Array) -> TokenizedTemplates:
    """Canonicalise texts. Tokens do not depend on context, so a passage is tokenized the same wherever it occurs."""
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    tokens = (
        _tokenize_words(words.dictionary).take(words.indices.to_numpy(), axis=0).ravel()
    )
    nonzero_indices = np.flatnonzero(tokens != 0)
    return TokenizedTemplates(
        tokens[nonzero_indices], np.searchsorted(nonzero_indices, 2 * offsets)
    )


def _tokenize_words(words: pa.Array) -> np.ndarray:
    """Return two tokens per word, padded with 0. Bare punctuation yields no tokens, while "$5" or "5kg" yields two."""
    stripped = pc.utf8_trim(words, _PUNCTUATION)
    for possessive in ("'s", "’s"):
        stripped = pc.if_else(
            pc.ends_with(stripped, possessive),
            pc.utf8_slice_codeunits(stripped, 0, -2),
            stripped,
        )
    lowercased = pc.utf8_lower(stripped)

    def is_in(word_list: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(word_list)))

    lengths = pc.utf8_length(stripped).to_numpy()
    is_name = (
        np.asarray(pc.utf8_is_title(stripped))
        & (lengths > 1)
        & ~is_in(SENTENCE_STARTERS + PRONOUNS)
    )
    kinds = np.select(
        [is_in(NUMBER_WORDS), is_in(UNITS), is_name], [NUMBER, UNIT, NAME], LITERAL
    )
    tokens = np.zeros((len(words), 2), np.uint64)
    tokens[:, 0] = _tag_tokens(
        pc.if_else(is_in(PRONOUNS), PRONOUNS[0], lowercased), kinds
    )

    numeric_rows = np.flatnonzero(
        np.asarray(pc.match_substring_regex(lowercased, r"^[$€£¥]?\d"))
    )
    matches = zip(
        numeric_rows,
        map(_QUANTITY.fullmatch, lowercased.take(numeric_rows).to_pylist()),
    )
    if quantities := [
        (row, match[2], match[1] or match[3]) for row, match in matches if match
    ]:
        rows, numbers, units = map(list, zip(*quantities))
        tokens[rows, 0], tokens[rows, 1] = _tag_tokens(
            pa.array(numbers), NUMBER
        ), _tag_tokens(pa.array(units), UNIT)
    return tokens


def _tag_tokens(words: pa.Array, kinds) -> np.ndarray:
    tokens = hash_strings(words) & ~np.uint64(KIND_MASK) | np.asarray(kinds, np.uint64)
    return tokens * (pc.binary_length(words).to_numpy() > 0)
