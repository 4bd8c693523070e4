"""A weighted lexicon, matched against folded text in one pass of an Aho-Corasick automaton."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import ahocorasick

from railbeat.llm.folding import TextFolder

# Insults and threats, weighted higher when benign use is rarer. A trailing * matches any suffix.
_TERMS_BY_WEIGHT = {
    1.5: """asshole*, bastard*, bitch*, drop dead, fuck you, go to hell, kill yourself,
        motherfuck*, piece of shit, scumbag*""",
    1.0: """arschloch, connard*, cretin*, dumbass, dummkopf, estúpido, gilipollas, hate you, idiot*,
        imbecil*, jackass, loser, losers, moron*, pendejo, salaud, scum, stupid""",
    0.8: "clown, clowns, disgusting, pathetic, shut up, trash, vermin, worthless",
    0.3: "crap, creep, dumb, filthy, freak, fuck*, garbage, jerk, shit, ugly",
}
INSULTS = {
    term.strip(): weight
    for weight, terms in _TERMS_BY_WEIGHT.items()
    for term in terms.split(",")
}

# Allowlist of benign phrases that contain the terms above.
EXCEPTIONS = (
    *("bastard file", "circus clown", "clean and jerk", "clown fish", "dumb waiter"),
    *(
        "freak accident",
        "freak storm",
        "garbage collect*",
        "garbage truck*",
        "idiot proof",
    ),
    *(
        "knee jerk",
        "losers bracket",
        "pathetic fallacy",
        "pond scum",
        "scope creep",
        "soap scum",
    ),
    *("take out the trash", "trash bag*", "trash bin", "trash can", "trash cans"),
)


class LexiconMatches(NamedTuple):
    """Match results for one text: word count, total matched weight and per-term counts."""

    n_words: int
    weight: float
    terms: dict[str, int]


class Lexicon:
    """Weighted words, phrases and stems. Matches inside a phrase in `exceptions` are ignored.

    Terms match on word boundaries, except that a trailing `*` allows any suffix. Overlaps are
    resolved in favour of the leftmost match, then the longest.
    """

    def __init__(
        self,
        weights: Mapping[str, float] = INSULTS,
        exceptions: Iterable[str] = EXCEPTIONS,
    ) -> None:
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        self.folder = TextFolder()
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *self.weights.items(),
            *((phrase, 0) for phrase in self.exceptions),
        ]:
            folded = self.folder.fold(term)
            if stem := folded.rstrip():
                pattern = stem if term.endswith("*") else folded
                payload = len(pattern), len(stem), term if weight else None
                self._automaton.add_word(pattern, payload)
        self._automaton.make_automaton()

    def extended(self, weights: Mapping[str, float]) -> Lexicon:
        """Return a new lexicon with additional terms. Existing terms keep their weights."""
        return Lexicon({**weights, **self.weights}, self.exceptions)

    def _occurrences(self, folded: str) -> Counter:
        matches = self._automaton.iter(folded) if len(self._automaton) else ()
        spans = sorted(
            (end + 1 - length, -length, stem_length, term)
            for end, (length, stem_length, term) in matches
        )
        term_counts, previous_end = Counter(), 0
        for start, _, stem_length, term in spans:
            if start >= previous_end:
                term_counts[term] += 1
                previous_end = start + stem_length
        del term_counts[None]
        return term_counts

    def match(self, text: str | None) -> LexiconMatches:
        """Search the whole text, taking each term's maximum count across the folded variants."""
        folded, *variants = self.folder.readings(text or "")
        term_counts = self._occurrences(folded)
        for variant in variants:
            term_counts |= self._occurrences(variant)
        total_weight = sum(
            self.weights[term] * count for term, count in term_counts.items()
        )
        return LexiconMatches(
            folded.count(" ") - 1, float(total_weight), dict(term_counts)
        )
