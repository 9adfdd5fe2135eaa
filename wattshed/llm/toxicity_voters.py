"""Lexicon- and regex-based labelling functions for weakly supervised toxicity scoring."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattshed.llm.batches import get_row_indices
from wattshed.llm.terms import find_terms, encode_word_terms
from wattshed.llm.words import tokenize_alphanumeric

# Common abusive words in English, German, French and Spanish, grouped by category.
LEXICONS = {
    "insults": """abruti crétin dumb dummkopf estúpido idiot idiota idiots imbecile imbécil imbécile loser losers moron
        morons stupid trottel""".split(),
    "contempt": "abschaum disgusting escoria filth ordure pathetic scum subhuman vermin worthless".split(),
    "profanity": "arschloch asshole bastard bitch connard fuck fucking merde mierda putain scheiße shit".split(),
}

# RE2 patterns for common abusive phrases and obfuscated spellings.
PATTERNS = {
    "name_calling": r"(?i)you(?:'re| are)? (?:such )?(?:an? )?(?:dumb|idiot|loser|moron|pathetic|stupid|worthless)",
    "threat": r"(?i)(?:kill|hurt|beat|shoot|stab) (?:you|yourself|them all)\b",
    "dismissal": r"(?i)shut up|go to hell|drop dead|nobody (?:likes|wants) you",
    "masked_word": r"(?i)f[*#@]+c?k|sh[*#!1]t\b|b[*#!1]tch|a[$*]{2}hole|[1!]d[1!i][o0]t|stup[1!]d",
}

# A dense match requires at least two lexicon hits in a text, and at least one hit per this many words.
DENSE_WORDS = 200


class ToxicityLabelers(NamedTuple):
    """Labelling functions: two per lexicon (dense match and any match) and one per regex pattern."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [
            f"{mode} {name}" for mode in ("dense", "any") for name in self.lexicons
        ] + list(self.patterns)

    @property
    def terms(self) -> np.ndarray:
        return np.unique(np.concatenate(list(self.lexicons.values())))

    def fire(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of toxic votes: a row per text and a column per function, in ``names`` order."""
        words = tokenize_alphanumeric(texts)
        terms = self.terms
        positions, term_indices = find_terms(words, terms)
        hit_counts = []
        for lexicon in self.lexicons.values():
            hit_positions = np.unique(positions[np.isin(terms, lexicon)[term_indices]])
            hit_counts.append(
                np.bincount(
                    get_row_indices(words.offsets, hit_positions), minlength=len(texts)
                )
            )
        dense_votes = [
            (count >= 2) & (count * DENSE_WORDS >= words.counts) for count in hit_counts
        ]
        regex_votes = [
            pc.match_substring_regex(texts, pattern).fill_null(False)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(
            [*dense_votes, *(count > 0 for count in hit_counts), *regex_votes]
        )

    def first_guess(self, votes: np.ndarray) -> np.ndarray:
        """Return the label model's initial probabilities: 1 for a dense match, 0.5 for any other vote, otherwise 0."""
        return (
            votes[:, : len(self.lexicons)].any(axis=1).astype(np.float64)
            + votes.any(axis=1)
        ) / 2


def encode_lexicon_terms(words: Iterable[str]) -> np.ndarray:
    return encode_word_terms(tokenize_alphanumeric(pa.array([" ".join(words)])))
