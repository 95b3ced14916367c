"""A grammar for detecting abusive clauses, composed of five weighted transducers, and its seed lexicon.

The insult and threat transducers emit two candidates per attack: a high-weight targeted one and a low-weight untargeted
one. Negation and reported speech downweight the attacks in their scope. The target transducer prunes every path on
which a targeted candidate does not refer to a person, so the best path has the highest-weight valid candidate for each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from slateworks.llm.transducers import Arc, Transducer

WORD, HARM, INTENT, NOT, SAYS, QUOTE, PAUSE, END, COPULA, ARTICLE, MODIFIER = range(11)
YOU, SUBJECT, PERSON_IS, OBJECT, FRONTED_OBJECT, SELF, OWNER, KIN, SPEAKER = range(
    11, 20
)
NEGATION_WINDOW = 3
THREAT_WINDOW = 4
SPEAKER_WINDOW = 2

# Common insults. Training adds corpus-specific ones.
INSULTS = """
asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak idiot idiots imbecile jerk loser
losers moron morons pathetic scum scumbag stupid trash ugly vermin worthless
""".split()
# The words of each grammatical role in English, German, French and Spanish.
ROLE_WORDS = {
    HARM: "kill murder hurt stab shoot strangle punch destroy töten umbringen erschießen tuer frapper matar golpear",
    INTENT: "will shall gonna going i'll we'll gotta should werde werden vais allons voy vamos",
    NOT: "not no never nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't wouldn't "
    "nicht kein keine nie pas jamais nunca",
    SAYS: "said says wrote writes called told shouted yelled claimed quoted sagte schrieb nannte disait dijo llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but just aber sondern mais pero sino",
    COPULA: "is are was were look looks sound sounds bist es êtes",
    ARTICLE: "a an the like ein eine un une una",
    MODIFIER: "such so very really and all of piece little big whole complete total utter absolute",
    YOU: "you du tu toi vous tú usted",
    SUBJECT: "he she they",
    PERSON_IS: "you're ur he's she's they're eres",
    OBJECT: "him her",
    FRONTED_OBJECT: "dich euch te",
    SELF: "yourself yourselves urself",
    OWNER: "your his their",
    KIN: "family mother father wife husband son daughter kids children",
    SPEAKER: "i we i've we've ich wir je j'ai nous yo",
}

# A target before an insult: "you idiot", "she is a lazy idiot", "are you stupid". Unlisted roles restart the match.
_FILLER_ROLES = (ARTICLE, MODIFIER, NOT, PAUSE, QUOTE)
_TARGET_TRANSITIONS = {
    "start": {
        YOU: "you",
        SUBJECT: "subject",
        KIN: "subject",
        PERSON_IS: "predicate",
        COPULA: "question",
    },
    "question": {YOU: "predicate", SUBJECT: "predicate"},
    "you": {COPULA: "predicate", NOT: "predicate", MODIFIER: "you"},
    "subject": {COPULA: "predicate", NOT: "predicate", MODIFIER: "subject"},
    "predicate": {WORD: "described", **dict.fromkeys(_FILLER_ROLES, "predicate")},
    "described": dict.fromkeys(_FILLER_ROLES, "described"),
}
_TARGETED_STATES = ("you", "predicate", "described")
# A target after an attack: "what a stupid cow she is", "hurt all of you", "hurt your family". None marks a full match.
_PENDING_TARGET_TRANSITIONS = {
    "insult": {MODIFIER: "insult", WORD: "noun", YOU: "person", SUBJECT: "person"},
    "noun": {YOU: "person", SUBJECT: "person"},
    "person": {COPULA: "person is"},
    "person is": {PAUSE: None, QUOTE: None, END: None},
    "threat": {MODIFIER: "threat", OWNER: "owner", YOU: None, OBJECT: None},
    "owner": {MODIFIER: "owner", KIN: None},
}


class Insult(NamedTuple):
    """An insulting word, with the probability that it is abusive when untargeted."""

    chance: float


class Attack(NamedTuple):
    """An ``insult`` or a ``threat``, with its context flags and its contribution to the path ``weight``."""

    kind: str
    targeted: bool
    weight: float
    negated: bool = False
    reported: bool = False
    names_person: bool = False


@dataclass(frozen=True)
class ClauseWeights:
    """Weights for scoring attacks. ``negated`` and ``reported`` are multipliers.

    A targeted insult counts as ``target_repeats`` occurrences. An untargeted insult after an article ("the trash")
    probably refers to an object, and counts as ``thing_repeats`` occurrences.
    """

    target_repeats: float = 8
    thing_repeats: float = 0.25
    targeted_threat: float = 0.95
    untargeted_threat: float = 0.1
    negated: float = 0.1
    reported: float = 0.2


def build_clause_transducer(weights: ClauseWeights) -> Transducer:
    """Build a transducer that reads a clause's symbols, then ``END``, and emits an :class:`Attack` for each attack."""

    def make_arc(attack: Attack, state: object) -> Arc:
        return attack, attack.weight, state

    def downweight(attack: Attack, factor: float, state: object) -> Arc:
        return attack._replace(weight=attack.weight * factor), factor, state

    def detect_insult(after_article: bool, symbol: object) -> Iterator[Arc]:
        if isinstance(symbol, Insult):
            untargeted_weight = 1 - (1 - symbol.chance) ** (
                weights.thing_repeats if after_article else 1
            )
            yield make_arc(
                Attack(
                    "insult", True, 1 - (1 - symbol.chance) ** weights.target_repeats
                ),
                after_article,
            )
            yield make_arc(Attack("insult", False, untargeted_weight), after_article)
        else:
            yield symbol, 1.0, symbol == ARTICLE

    def detect_threat(state: tuple[int, bool], symbol: object) -> Iterator[Arc]:
        """Detect a harm verb shortly after an intent word ("will hurt") or aimed at the reader ("hurt yourself")."""
        remaining_window, after_harm = state
        next_state = (
            THREAT_WINDOW if symbol == INTENT else max(remaining_window - 1, 0)
        ), symbol == HARM
        if symbol == HARM and remaining_window:
            yield make_arc(Attack("threat", True, weights.targeted_threat), next_state)
            yield make_arc(
                Attack("threat", False, weights.untargeted_threat), next_state
            )
        elif symbol == SELF and after_harm:
            yield make_arc(
                Attack("threat", True, weights.targeted_threat, names_person=True),
                next_state,
            )
        else:
            yield symbol, 1.0, next_state

    def apply_negation(remaining_window: int, symbol: object) -> Iterator[Arc]:
        """Downweight attacks within the negation window, which ends at a pause. Consecutive attacks count as one word.

        A negation directly before a personal pronoun is an interjection ("no you idiot") and negates nothing.
        """
        if isinstance(symbol, Attack) and remaining_window:
            yield downweight(
                symbol._replace(negated=True), weights.negated, remaining_window
            )
        elif remaining_window == NEGATION_WINDOW and symbol in (
            YOU,
            SUBJECT,
            PERSON_IS,
        ):
            yield symbol, 1.0, 0
        else:
            yield symbol, 1.0, {NOT: NEGATION_WINDOW, PAUSE: 0}.get(
                symbol, max(remaining_window - 1, 0)
            )

    def detect_reported_speech(
        state: tuple[bool, bool, int], symbol: object
    ) -> Iterator[Arc]:
        """Downweight attacks in quotation marks, or after a reporting verb whose subject is not the speaker."""
        reported, quoted, speaker_window = state
        if isinstance(symbol, Attack) and (reported or quoted):
            yield downweight(symbol._replace(reported=True), weights.reported, state)
        elif symbol == SPEAKER:
            yield WORD, 1.0, (reported, quoted, SPEAKER_WINDOW)
        else:
            next_window = 0 if symbol in (YOU, SUBJECT) else max(speaker_window - 1, 0)
            yield symbol, 1.0, (
                reported or (symbol == SAYS and not speaker_window),
                quoted != (symbol == QUOTE),
                next_window,
            )

    def resolve_target(
        state: tuple[str, bool, str | None], symbol: object
    ) -> Iterator[Arc]:
        """Require a targeted insult to describe a person, and a targeted threat to have a person as its object."""
        target_state, has_object, pending_state = state
        role = MODIFIER if isinstance(symbol, Attack) else symbol
        if pending_state and role not in _PENDING_TARGET_TRANSITIONS[pending_state]:
            return
        pending_state = (
            pending_state and _PENDING_TARGET_TRANSITIONS[pending_state][role]
        )
        if isinstance(symbol, Attack) and symbol.targeted:
            has_target = (
                (has_object or symbol.names_person)
                if symbol.kind == "threat"
                else target_state in _TARGETED_STATES
            )
            if not has_target and pending_state not in (None, symbol.kind):
                return
            pending_state = pending_state if has_target else symbol.kind
        target_state = (
            _TARGET_TRANSITIONS["start"] | _TARGET_TRANSITIONS[target_state]
        ).get(role, "start")
        yield symbol, 1.0, (
            target_state,
            has_object or role == FRONTED_OBJECT,
            pending_state,
        )

    return (
        Transducer(False, detect_insult)
        .then(Transducer((0, False), detect_threat))
        .then(Transducer(0, apply_negation))
        .then(Transducer((False, False, 0), detect_reported_speech))
        .then(Transducer(("start", False, None), resolve_target))
    )
