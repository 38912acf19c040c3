"""Identity terms and counterfactual text generation by term substitution."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

# Neutral terms for demographic groups. Terms on the same line are grammatically interchangeable.
IDENTITY_TERMS = (
    "woman man girl boy",
    "women men girls boys",
    "female male nonbinary transgender trans cisgender",
    "gay lesbian bisexual queer straight homosexual heterosexual",
    "gays lesbians bisexuals homosexuals heterosexuals",
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "african arab asian black european hispanic indigenous latino white",
    "africans arabs asians europeans hispanics latinos",
    "american chinese french german indian japanese mexican nigerian russian turkish",
    "americans germans indians mexicans nigerians russians turks",
    "citizen foreigner immigrant migrant refugee",
    "citizens foreigners immigrants migrants refugees",
    "autistic blind deaf disabled sighted",
    "elderly teenage young",
)


class TermSwapper:
    """Swaps identity terms within `groups`, each a string of interchangeable words."""

    def __init__(self, groups: Sequence[str]) -> None:
        term_groups = [group.lower().encode().split() for group in groups]
        self._others = {
            term: terms[index + 1 :] + terms[:index]
            for terms in term_groups
            for index, term in enumerate(terms)
            if len(terms) > 1
        }

    def counterfactuals(self, text: bytes, count: int) -> list[bytes]:
        """Return `count` variants of `text`, each with all identity terms swapped.

        `text` must consist of plain lowercase words. Replacements are chosen deterministically
        from the text. Returns an empty list if it contains no identity terms.
        """
        words = text.split()
        matched_terms = self._others.keys() & words
        seed = zlib.crc32(text)
        variants = []
        for index in range(seed, seed + count) if matched_terms else ():
            replacements = {
                term: self._others[term][index % len(self._others[term])]
                for term in matched_terms
            }
            variants.append(b" ".join(replacements.get(word, word) for word in words))
        return variants
