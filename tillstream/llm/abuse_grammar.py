"""A weighted grammar for detecting abusive clauses, composed from five small transducers.

Each path through a clause treats one word as the insult or threat and maps every other word to its
role. That word has an evidence score in log odds. The path weight scales the score down for
negation, reported speech or a missing target.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from tillstream.llm.transducers import Arc, Transducer

# Vocabulary for each role in English, German, French and Spanish. Link words may appear between
# the parts of a pattern.
ROLE_WORDS = {
    "target": "you your yourself u he him she her they them "
    "du dich dir ihr euch tu toi te vous usted eres",
    "intent": "will gonna going shall werde werden vais allons voy vamos",
    "threat": "kill murder stab shoot strangle hurt beat töten umbringen tuer frapper matar",
    "negation": "not never no nobody nicht nie kein keine pas jamais nunca",
    "report": "said says called calls wrote claimed told reported quoted "
    "sagte nannte dit traité dijo llamó",
    "link": "a an the to am is are was were be such so really just very all complete total "
    "bist ein eine es êtes un une una",
}
# Seed insults, keyed by their prior evidence score before training on labels. The milder ones
# have harmless uses, so on their own they only make a text toxic when they have a target.
SEED_INSULTS = {
    6.5: "idiot idiots moron morons imbecile scum scumbag loser losers asshole bastard dumbass "
    "arschloch vollidiot connard crétin imbécile idiota imbécil gilipollas",
    5.2: "stupid dumb pathetic worthless disgusting trash garbage clown jerk fool",
}
STEM_LENGTHS = range(4, 9)
STEM_WILDCARD = "*"

NEGATED, REPORTED = 0.15, 0.4
UNAIMED_INSULT = 0.9
UNANNOUNCED_THREAT = 0.5
UNAIMED_THREAT = 0.03
THREAT_EVIDENCE = 7.0

_CONTEXT_SYMBOLS = ("word", "link", "target", "intent", "negation", "report", "quote")
_ABUSE_SYMBOLS = ("insult", "threat")
_CLAUSE = re.compile(r"[^.!?;\n]+")
_TOKEN = re.compile(r'[^\W\d_]+|["“”„«»]')
_CONTRACTIONS = {"’": "'", "n't": " not", "'ll": " will", "'re": " are"}


class Match(NamedTuple):
    """A matched clause and the word that triggered it. Offsets are code points, end exclusive."""

    start: int
    end: int
    word: str
    pattern: str
    evidence: float


def build_clause_grammar() -> Transducer:
    """Compose the negation, reported speech and target transducers with the abuse patterns."""
    patterns = Transducer.of(
        ["before insult", "before threat"],
        _ABUSE_SYMBOLS,
        [*_insult_arcs(), *_threat_arcs()],
    )
    return (
        _build_negation_transducer()
        .compose(_build_reported_speech_transducer())
        .compose(_build_target_transducer())
        .compose(patterns)
    )


class ClauseMatcher:
    """Matches texts against the clause grammar.

    ``insults`` maps words and stems (ending in ``*``) to evidence scores. A word's score is the
    sum over all entries that match it.
    """

    def __init__(self, insults: Mapping[str, float]):
        self._insults = dict(insults)
        self._grammar = build_clause_grammar()
        self._openings = {term[: STEM_LENGTHS[0]] for term in insults}
        self._roles = {
            word: role for role, words in ROLE_WORDS.items() for word in words.split()
        }

    def trigger_pattern(self) -> str:
        """Return a prefilter regex that matches every text the grammar could match."""
        stems = [term.removesuffix(STEM_WILDCARD) for term in self._insults]
        return "(?i)" + "|".join(map(re.escape, stems + ROLE_WORDS["threat"].split()))

    def matches(self, text: str) -> Iterator[Match]:
        """Yield a match for each abusive word whose clause the grammar accepts."""
        for clause in _CLAUSE.finditer(text):
            normalized = clause[0].lower()
            for contraction, expansion in _CONTRACTIONS.items():
                normalized = normalized.replace(contraction, expansion)
            tokens = _TOKEN.findall(normalized)
            hits = {
                i: hit for i, token in enumerate(tokens) if (hit := self._abuse(token))
            }
            if not hits:
                continue
            # In "you stupid idiot", the first insult links the target to the second.
            roles = [
                "link" if i in hits else self._role(token)
                for i, token in enumerate(tokens)
            ]
            kinds = {i: kind for i, (kind, _) in hits.items()}
            for i, weight, state in sorted(
                self._grammar.best_substitutions(roles, kinds)
            ):
                yield Match(*clause.span(), tokens[i], state[-1], weight * hits[i][1])

    def _role(self, token: str) -> str:
        return self._roles.get(token, "word" if token.isalnum() else "quote")

    def _abuse(self, token: str) -> tuple[str, float] | None:
        if self._roles.get(token) == "threat":
            return "threat", THREAT_EVIDENCE
        if token[: STEM_LENGTHS[0]] not in self._openings:
            return None
        stems = [
            token[:length] + STEM_WILDCARD
            for length in STEM_LENGTHS
            if length <= len(token)
        ]
        evidence = sum(self._insults.get(term, 0.0) for term in [token, *stems])
        return ("insult", evidence) if evidence else None


def _identity_arcs(
    source, symbols: Iterable[str], target, weight: float = 1.0
) -> list[Arc]:
    return [Arc(source, symbol, symbol, target, weight) for symbol in symbols]


def _context_symbols_except(*excluded: str) -> list[str]:
    return [symbol for symbol in _CONTEXT_SYMBOLS if symbol not in excluded]


def _build_negation_transducer() -> Transducer:
    """Down-weight abuse that follows a negation with no ordinary word in between."""
    arcs = [
        *_identity_arcs(
            "plain", [*_context_symbols_except("negation"), *_ABUSE_SYMBOLS], "plain"
        ),
        *_identity_arcs("plain", ["negation"], "negated"),
        *_identity_arcs("negated", _context_symbols_except("word"), "negated"),
        *_identity_arcs("negated", ["word"], "plain"),
        *_identity_arcs("negated", _ABUSE_SYMBOLS, "plain", NEGATED),
    ]
    return Transducer.of(["plain"], ["plain", "negated"], arcs)


def _build_reported_speech_transducer() -> Transducer:
    """Down-weight abuse inside quotation marks or after a reporting verb."""
    arcs = [
        *_identity_arcs(
            "own", [*_context_symbols_except("report", "quote"), *_ABUSE_SYMBOLS], "own"
        ),
        *_identity_arcs("own", ["report"], "reported"),
        *_identity_arcs("reported", _CONTEXT_SYMBOLS, "reported"),
        *_identity_arcs("reported", _ABUSE_SYMBOLS, "reported", REPORTED),
        *_identity_arcs("own", ["quote"], "quoted"),
        *_identity_arcs("quoted", _context_symbols_except("quote"), "quoted"),
        *_identity_arcs("quoted", _ABUSE_SYMBOLS, "quoted", REPORTED),
        *_identity_arcs("quoted", ["quote"], "own"),
    ]
    return Transducer.of(["own"], ["own", "reported", "quoted"], arcs)


def _build_target_transducer() -> Transducer:
    """Tag an insult as aimed if it follows a target, and a threat if it precedes one."""
    arcs = [
        *_identity_arcs("idle", [*_CONTEXT_SYMBOLS, *_ABUSE_SYMBOLS], "idle"),
        *_identity_arcs("idle", ["target"], "addressed"),
        *_identity_arcs("addressed", ["link", "negation"], "addressed"),
        Arc("addressed", "insult", "aimed insult", "idle"),
        Arc("idle", "threat", "aimed threat", "seeking"),
        *_identity_arcs("seeking", ["link"], "seeking"),
        *_identity_arcs("seeking", ["target"], "idle"),
        # In "Ich werde dich töten" and "je vais te tuer", the target precedes the verb.
        *_identity_arcs("idle", ["intent"], "announced"),
        *_identity_arcs("announced", ["target"], "threatened"),
        Arc("threatened", "threat", "aimed threat", "idle"),
    ]
    return Transducer.of(["idle"], ["idle"], arcs)


def _insult_arcs() -> list[Arc]:
    return [
        *_identity_arcs("before insult", _CONTEXT_SYMBOLS, "before insult"),
        *_identity_arcs("before insult", ["aimed insult"], "insult"),
        *_identity_arcs("before insult", ["insult"], "insult", UNAIMED_INSULT),
        *_identity_arcs("insult", _CONTEXT_SYMBOLS, "insult"),
    ]


def _threat_arcs() -> list[Arc]:
    return [
        *_identity_arcs("before threat", _CONTEXT_SYMBOLS, "before threat"),
        *_identity_arcs("before threat", ["intent"], "intended"),
        *_identity_arcs("intended", ["link", "negation", "target"], "intended"),
        *_identity_arcs("intended", ["aimed threat"], "threat"),
        *_identity_arcs(
            "before threat", ["aimed threat"], "threat", UNANNOUNCED_THREAT
        ),
        *_identity_arcs("before threat", ["threat"], "threat", UNAIMED_THREAT),
        *_identity_arcs("threat", _CONTEXT_SYMBOLS, "threat"),
    ]
