"""Generate counterfactual sentence pairs by swapping identity terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping

# Identity terms by category. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS = {
    "faith": "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "believers": "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "orientation": "bisexual gay heterosexual homosexual lesbian queer straight transgender",
    "origin": "african american arab asian black chinese european hispanic indian mexican white",
    "peoples": "africans americans arabs asians europeans immigrants indians mexicans refugees",
    "gender": "boy girl man woman",
    "genders": "boys girls men women",
    "condition": "autistic blind deaf disabled elderly young",
}

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


class TermSwapper:
    """Swaps single-word ``terms``, given as one space-separated string per category."""

    def __init__(self, terms: Mapping[str, str] = IDENTITY_TERMS):
        categories = [term_list.lower().split() for term_list in terms.values()]
        self.alternatives = {
            term: [other for other in category if other != term]
            for category in categories
            for term in category
            if len(set(category)) > 1
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield each lowercased sentence that contains a term, paired with its counterfactual.

        Replacements are chosen deterministically from the sentence's hash.
        """
        for sentence in _SENTENCE_PATTERN.findall(text.lower()):
            if not self.alternatives.keys().isdisjoint(_WORD_PATTERN.findall(sentence)):
                yield sentence, self._swapped(sentence)

    def _swapped(self, sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            replacements = self.alternatives.get(match[0], [match[0]])
            return replacements[sentence_hash % len(replacements)]

        return _WORD_PATTERN.sub(replace_term, sentence)
