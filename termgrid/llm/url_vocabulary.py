"""Detect unwanted sites by matching their URLs against a weighted term blocklist.

One Aho-Corasick automaton finds any number of terms in a single pass over a URL. A plain substring search
would give false positives such as "essex" and "alphabet", so a hit counts only if it covers a whole word (a run
of letters), alone or with adjacent hits. The latter is needed because host names concatenate words, as in "freebets".
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick


class Term(NamedTuple):
    """A blocklist term. A ``strict`` term rejects a URL on its own; a soft term adds its ``weight`` to the score.

    Set ``anywhere`` to skip the word boundary check for a term that never occurs inside a harmless word.
    """

    text: str
    weight: int = 0
    strict: bool = False
    anywhere: bool = False


class TermMatches(NamedTuple):
    """Match results for one URL: hit counts including repeats, total weight of distinct soft terms, and distinct terms."""

    strict_hits: int
    soft_hits: int
    soft_weight: int
    terms: list[str]
    is_rejected: bool


@dataclass(frozen=True)
class UrlVocabulary:
    """Rejects a URL with any strict term, or at least ``least_terms`` distinct soft terms totalling ``least_weight`` or more."""

    terms: Sequence[Term]
    least_terms: int = 2
    least_weight: int = 4

    def __post_init__(self):
        texts = [term.text.lower() for term in self.terms]
        if "" in texts or len(set(texts)) < len(texts):
            raise ValueError("terms must be distinct and not empty")
        if self.least_terms < 1:
            raise ValueError("least_terms must be positive")

    def searcher(self) -> Callable[[str], TermMatches]:
        """Build the automaton and return a case-insensitive search function, linear in URL length and hit count."""
        automaton = ahocorasick.Automaton()
        for term in self.terms:
            automaton.add_word(term.text.lower(), term._replace(text=term.text.lower()))
        automaton.make_automaton()
        empty_result = self._weigh(Counter())

        def search(url: str) -> TermMatches:
            url = url.lower()
            matches = automaton.iter(url) if self.terms else ()
            hits = [
                (last_index + 1 - len(term.text), last_index + 1, term)
                for last_index, term in matches
            ]
            return (
                self._weigh(_count_word_aligned_hits(url, hits))
                if hits
                else empty_result
            )

        return search

    def _weigh(self, hit_counts: Counter[Term]) -> TermMatches:
        soft_terms = [term for term in hit_counts if not term.strict]
        soft_hits = sum(hit_counts[term] for term in soft_terms)
        soft_weight = sum(term.weight for term in soft_terms)
        strict_hits = hit_counts.total() - soft_hits
        is_rejected = (
            strict_hits > 0
            or len(soft_terms) >= self.least_terms
            and soft_weight >= self.least_weight
        )
        return TermMatches(
            strict_hits,
            soft_hits,
            soft_weight,
            sorted(term.text for term in hit_counts),
            is_rejected,
        )


def _count_word_aligned_hits(
    url: str, hits: list[tuple[int, int, Term]]
) -> Counter[Term]:
    """Count hits that reach both word boundaries, directly or via adjacent hits. ``hits`` must be sorted by end offset."""

    def is_boundary(position: int) -> bool:
        return not (
            0 < position < len(url) and url[position - 1 : position + 1].isalpha()
        )

    reachable_from_start = set()
    reachable_from_end = set()
    hit_counts = Counter()
    for start, end, _ in hits:
        if start in reachable_from_start or is_boundary(start):
            reachable_from_start |= {start, end}
    for start, end, term in reversed(hits):
        if end in reachable_from_end or is_boundary(end):
            reachable_from_end |= {start, end}
        if term.anywhere or start in reachable_from_start and end in reachable_from_end:
            hit_counts[term] += 1
    return hit_counts


def _make_terms(words: str, **term_kwargs) -> list[Term]:
    return [Term(word, **term_kwargs) for word in words.split()]


# Terms typical of adult, gambling, pharma-spam, piracy, advertising and link-spam sites. Soft terms of weight 3
# are strong signals but also occur in news and reference pages; those of weight 1 are only supporting evidence.
DEFAULT_VOCABULARY = UrlVocabulary(
    [
        *_make_terms(
            "camgirl hentai keygen onlinecasino paydayloan sportsbook viagra",
            strict=True,
            anywhere=True,
        ),
        *_make_terms("cialis levitra milf porn porno warez xxx", strict=True),
        *_make_terms(
            "backlinks bets betting casino casinos erotic escort escorts gambling jackpot nsfw",
            weight=3,
        ),
        *_make_terms("nude nudes nulled pills roulette spam steroids", weight=3),
        *_make_terms(
            "ads adult affiliate bet bingo blackjack crack dating forex hookup loans lottery payday",
            weight=2,
        ),
        *_make_terms(
            "pharmacy poker popup replica sex sexy slots spins torrent track tracker webcam",
            weight=2,
        ),
        *_make_terms(
            "bonus buy cash cheap click discount farm free girls hot prize promo win",
            weight=1,
        ),
    ]
)
