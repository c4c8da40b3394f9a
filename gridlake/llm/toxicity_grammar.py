"""Weighted pattern grammar for detecting abusive clauses.

A word can be tagged as plain or as one of its word classes. The grammar accepts tag sequences that
contain exactly one insult or threat, and weights each by its context. For example, "you are an
idiot" scores higher than the word alone, and "you are not an idiot" or "he called me an idiot"
scores lower.
"""

from functools import reduce
from typing import NamedTuple

from gridlake.llm.transducers import Arc, Transducer, compose, build_transducer

PLAIN = "plain"
INSULT = "insult"
ADJECTIVE = "adjective"
STRESS = "stress"
HARM = "harm"
SPEAKER = "speaker"
FUTURE = "future"
INTENT = "intent"
TARGET = "target"
OBJECT = "object"
NEGATION = "negation"
EXCEPTION = "exception"
PAUSE = "pause"
CONTRAST = "contrast"
REPORT, QUOTE = "report", "quote"
# Intermediate symbols, emitted by one transducer for the next. No word maps to them directly.
THREAT, THING = "threat", "thing"

# Lexicon for each class in English, German, French and Spanish. Training adds more insults.
WORD_CLASSES = {
    INSULT: """asshole bastard cretin idiot idiots imbecile loser moron morons scum
        arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        gilipollas idiota imbécil""",
    ADJECTIVE: """brainless moronic stupid
        bescheuert hirnlos
        stupide
        estúpida estúpido""",
    STRESS: """absolute complete damn total utter
        totaler verdammter
        espèce sale
        maldito pedazo""",
    HARM: """hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln
        égorger frapper tuer
        golpear matar""",
    SPEAKER: """i i'm we we're
        ich wir
        j'ai je nous
        nosotros yo""",
    FUTURE: """going gonna shall will
        werden""",
    INTENT: """go i'll should we'll
        werde
        allons vais
        vamos voy""",
    TARGET: """he her him she them they you you're your yourself
        du
        toi tu
        eres tú usted""",
    OBJECT: """dich dir euch
        te vous""",
    NEGATION: """aren't can't cannot didn't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie
        jamais pas
        jamás nunca""",
    EXCEPTION: """doubt just only
        nur
        seulement
        solo""",
    PAUSE: ", :",
    CONTRAST: """but
        aber sondern
        mais
        pero sino""",
    REPORT: """called claimed quoted said says threatened wrote
        nannte sagte schrieb
        dit traité
        dijo llamó""",
    QUOTE: '" “ ” „ « »',
}
SYMBOLS = (PLAIN, THREAT, THING, *WORD_CLASSES)
# A clause can only match if it contains a word from one of these classes.
TRIGGERS = (INSULT, ADJECTIVE, HARM)

_MATCH_SYMBOLS = (INSULT, THREAT)
# Scope in tokens of a speaker, intent or negation cue, and maximum threat-to-target distance.
_SCOPE_TOKENS = 3
# Maximum distance from an object to the verb that follows it, as in German word order.
_SCOPE_TOKENS_AFTER_OBJECT = 8
_STRESSED, _NEGATED, _REPORTED = 1.5, 0.05, 0.08
# Keyed by (match type, whether it targets a person).
_TARGET_WEIGHTS = {
    (INSULT, True): 2.0,
    (INSULT, False): 1.0,
    (THING, True): 2.0,
    (THING, False): 0.1,
    (THREAT, True): 3.0,
    (THREAT, False): 0.1,
}


class _TargetState(NamedTuple):
    """Tracks the match type, the target's word class and the remaining scope of a threat."""

    match: str | None = None
    named_by: str | None = None
    reach: int = 0

    def weight(self) -> float:
        return _TARGET_WEIGHTS.get((self.match, bool(self.named_by)), 0.0)


class _ReportedSpeechState(NamedTuple):
    """Tracks the symbol that opened reported speech, and whether an open quote contains a match."""

    opened_by: str | None = None
    quoted_match: bool = False
    after_speaker: bool = False


def build_clause_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    stages = (
        build_transducer(SYMBOLS, None, _insult_transition),
        build_transducer(SYMBOLS, (0, 0), _threat_transition),
        build_transducer(
            SYMBOLS, _TargetState(), _target_transition, _TargetState.weight
        ),
        build_transducer(SYMBOLS, 0, _negation_transition),
        build_transducer(SYMBOLS, _ReportedSpeechState(), _reported_speech_transition),
    )
    return reduce(compose, stages)


def _insult_transition(previous: str | None, symbol: str) -> Arc:
    """Upweight an insult after an intensifier; tag a plain word after an adjective as `THING`."""
    if symbol in (INSULT, ADJECTIVE):
        weight = _STRESSED if previous == STRESS else 1.0
        return INSULT, weight, symbol if symbol == ADJECTIVE else None
    output = THING if (previous, symbol) == (ADJECTIVE, PLAIN) else symbol
    return output, 1.0, symbol if symbol == STRESS else None


def _threat_transition(reaches: tuple[int, int], symbol: str) -> Arc | None:
    """Tag a harm word as a threat in the scope of an intent cue; elsewhere it can only be plain.

    Future tense signals intent only in the first person, so "smoking will kill you" is no threat.
    """
    speaker_scope, intent_scope = reaches
    if symbol == HARM:
        return (THREAT, 1.0, (0, 0)) if intent_scope else None
    if symbol == INTENT or symbol == FUTURE and speaker_scope:
        return symbol, 1.0, (0, _SCOPE_TOKENS)
    if intent_scope and symbol in (OBJECT, SPEAKER):
        return (
            symbol,
            1.0,
            (0, _SCOPE_TOKENS_AFTER_OBJECT if symbol == OBJECT else _SCOPE_TOKENS),
        )
    return (
        symbol,
        1.0,
        (
            _update_scope(speaker_scope, symbol, SPEAKER),
            _update_scope(intent_scope, symbol, INTENT),
        ),
    )


def _target_transition(aim: _TargetState, symbol: str) -> Arc | None:
    """Resolve the target: anyone in the clause for an insult, but only the object for a threat."""
    if symbol in _MATCH_SYMBOLS and aim.match:
        return None
    if symbol == THREAT:
        aim = (
            _TargetState(THREAT, TARGET)
            if aim.named_by == OBJECT
            else _TargetState(THREAT, None, _SCOPE_TOKENS)
        )
    elif symbol in (INSULT, THING):
        aim = _TargetState(symbol, aim.named_by and TARGET)
    elif symbol not in (TARGET, OBJECT):
        aim = aim._replace(reach=_update_scope(aim.reach, symbol, THREAT))
    elif not aim.match:
        aim = _TargetState(None, symbol)
    elif aim.match == INSULT or aim.reach:
        aim = _TargetState(aim.match, TARGET)
    return symbol, 1.0, aim


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight a match in the scope of a negation, except after "not only" or "no doubt"."""
    weight = _NEGATED if reach and symbol in _MATCH_SYMBOLS else 1.0
    return (
        symbol,
        weight,
        0 if symbol == EXCEPTION else _update_scope(reach, symbol, NEGATION),
    )


def _reported_speech_transition(voice: _ReportedSpeechState, symbol: str) -> Arc:
    """Downweight a match inside a closed quotation or in speech attributed to someone else.

    Indirect speech ends at a contrast word such as "but".
    """
    is_match = symbol in _MATCH_SYMBOLS
    if voice.opened_by == QUOTE and symbol == QUOTE:
        return symbol, _REPORTED if voice.quoted_match else 1.0, _ReportedSpeechState()
    if QUOTE in (voice.opened_by, symbol):
        return symbol, 1.0, _ReportedSpeechState(QUOTE, voice.quoted_match or is_match)
    if voice.opened_by == REPORT and symbol != CONTRAST:
        return symbol, _REPORTED if is_match else 1.0, voice
    if symbol == REPORT and not voice.after_speaker:
        return symbol, 1.0, _ReportedSpeechState(REPORT)
    return symbol, 1.0, _ReportedSpeechState(after_speaker=symbol == SPEAKER)


def _update_scope(reach: int, symbol: str, cue_symbol: str) -> int:
    if symbol == cue_symbol:
        return _SCOPE_TOKENS
    return 0 if symbol in (PAUSE, CONTRAST) else max(reach - 1, 0)
