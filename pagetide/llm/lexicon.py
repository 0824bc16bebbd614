"""Word classes for the grammar of abusive clauses."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from pagetide.llm.transducers import Symbol
from pagetide.llm.words import BYTE_MASKS, TextBuffer, WordSpans

STEM_WILDCARD = "*"
MAX_STEM_BYTES = 8

# Common lowercase English, German, French and Spanish words for each class. Words are split at apostrophes, so
# "t" and "ll" come from "isn't" and "I'll". Most insults are learned from labels rather than listed here.
_BUILTIN_WORDS = {
    Symbol.INSULT: """
        asshole* bastard* bitch* cretin* dumbass* idiot* imbecil* jerk jerks loser* moron* scum scumbag* stupid
        arschloch dummkopf trottel vollidiot  abruti* connard* crétin* imbécile salaud*  estúpido gilipollas imbécil
    """,
    Symbol.VIOLENCE: """
        beat burn choke hang hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln  étrangler frapper tuer  apuñalar golpear matar
    """,
    Symbol.INTENT: "going gonna ll must shall should want will  werde werden  allons vais  vamos voy",
    Symbol.TARGET: "her him them u you your yourself  dein deine dich dir euch  toi tu vous  eres tú usted ustedes",
    Symbol.NEGATION: "hardly never no nobody not t  kein keine nicht niemals  jamais pas  jamás nunca",
    Symbol.REPORT: """
        according alleged called claimed quoted reported said says told wrote
        nannte sagte schrieb  déclaré disait dit  dijo escribió llamó
    """,
}
BUILTIN_TERMS = {
    form: symbol
    for symbol, terms in _BUILTIN_WORDS.items()
    for term in terms.split()
    for form in (term, term.removesuffix(STEM_WILDCARD))
}

_FILTER_BITS = 16


class Lexicon:
    """Maps words to their classes. A term is a whole word, or a stem of up to eight bytes followed by ``*``.

    A stem matches strictly longer words with that prefix. Exact matches take precedence over stems, and longer stems
    over shorter ones.
    """

    def __init__(self, terms: Mapping[str, Symbol]):
        self.terms = list(terms)
        self._symbols = np.array([*terms.values(), Symbol.WORD], np.uint8)
        term_words = TextBuffer.of(
            pa.array([term.removesuffix(STEM_WILDCARD) for term in terms], pa.string())
        ).words()
        is_stem = np.array([term.endswith(STEM_WILDCARD) for term in terms], bool)
        if (term_words.counts() != 1).any() or (
            term_words.lengths[is_stem] > MAX_STEM_BYTES
        ).any():
            raise ValueError(
                f"A term is one word, and a stem has at most {MAX_STEM_BYTES} bytes."
            )
        self._whole = _KeyIndex(term_words.hashes(), ~is_stem)
        self._stems = {
            length: _KeyIndex(
                term_words.heads(), is_stem & (term_words.lengths == length)
            )
            for length in np.unique(term_words.lengths[is_stem]).tolist()
        }

    def matches(self, words: WordSpans) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return matches as ``(word_indices, term_indices)`` pairs, from lowest to highest precedence."""
        prefixes, lengths = words.heads(), words.lengths
        stems = [
            lookup.find((prefixes & BYTE_MASKS[size]) * (lengths > size))
            for size, lookup in self._stems.items()
        ]
        return [*stems, self._whole.find(words.hashes())]

    def classify(self, words: WordSpans) -> np.ndarray:
        """Return the symbol for each word."""
        symbols = np.full(len(words), Symbol.WORD, np.uint8)
        for word_indices, term_indices in self.matches(words):
            symbols[word_indices] = self._symbols[term_indices]
        return symbols


class _KeyIndex:
    """Sorted index of the 64-bit keys selected by ``mask``. A hash filter rejects most misses before binary search."""

    def __init__(self, keys: np.ndarray, mask: np.ndarray):
        self._positions = np.flatnonzero(mask)[np.argsort(keys[mask])]
        self._keys = keys[self._positions]
        self._flags = np.zeros(1 << _FILTER_BITS, bool)
        self._flags[_slot_indices(self._keys)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``keys`` and in the array the index was built from."""
        candidates = np.flatnonzero(self._flags[_slot_indices(keys)])
        sorted_positions = (
            np.searchsorted(self._keys, keys[candidates], side="right") - 1
        )
        is_match = self._keys[sorted_positions] == keys[candidates]
        return candidates[is_match], self._positions[sorted_positions[is_match]]


def _slot_indices(keys: np.ndarray) -> np.ndarray:
    return (keys * 0x9E3779B97F4A7C15 >> 64 - _FILTER_BITS).view(np.int64)
