"""State machine for valid role sequences in a conversation, and the edits that repair invalid ones.

A well-formed conversation is empty, or has an optional system turn followed by pairs of user and assistant turns.
Roles are identified by their first letter.
"""

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

from almoner.llm.conversations.audit_paths import Transition, find_min_cost_paths

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}

# Faults in order of precedence. Blank and duplicate turns are always deleted; retaining a truncated one adds a penalty.
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
TRUNCATION_COST = 1
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# Transition table: state -> {allowed role initial: next state}.
TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
COMPLETE_STATES = (START, AFTER_ASSISTANT)
LEGAL_NEIGHBOURS = ("su", "ua", "au")

# (role initial, fault): the only properties of a turn that affect which edits are chosen.
TurnType = tuple[str, str | None]


def detect_fault(text: str, is_duplicate: bool) -> str | None:
    """Return a turn's fault, if any. ``is_duplicate`` means an earlier turn has the same role and text."""
    content = text.rstrip(WHITE_SPACE)
    if not content:
        return BLANK
    if is_duplicate:
        return DUPLICATE
    return None if content[-1] in SENTENCE_ENDS else TRUNCATED


def get_expected_role(state: int) -> str:
    """Return the role of an inserted or reassigned turn. It is fixed per state, so an audit determines the repair."""
    return "assistant" if state == AFTER_USER else "user"


@lru_cache(maxsize=256)
def cheapest_moves(
    kinds: tuple[TurnType, ...], source: int, is_last: bool
) -> dict[int, Transition]:
    """Return the minimum-cost edits for consecutive turns starting in state ``source``, keyed by target state.

    If the turns end their conversation, the only target state is ``END``.
    """
    steps = [_turn_transitions(*kind) for kind in kinds] + [
        _final_transitions()
    ] * is_last
    paths = find_min_cost_paths(steps, source)
    return {
        target: Transition(source, target, cost, str(audit))
        for target, (cost, audit) in paths.items()
    }


def iter_edited_roles(
    roles: Sequence[str], transition: Transition
) -> Iterator[tuple[int | None, str, str]]:
    """Yield (turn index, edit, resulting role) for each edit in a transition. The index is ``None`` for insertions."""
    state = transition.source
    indexes = iter(range(len(roles)))
    for edit in transition.edits:
        index = None if edit == INSERT else next(indexes)
        role = get_expected_role(state) if edit in (INSERT, REROLE) else roles[index]
        if edit != DELETE:
            state = TRANSITIONS[state][role[0]]
        yield index, edit, role


def turn_kind(role: str, fault: str | None) -> TurnType:
    """Return the ``TurnType`` of a turn, mapping every unrecognized role initial to an empty string."""
    return role[0] if role.startswith(("s", "u", "a")) else "", fault


@cache
def _turn_transitions(initial: str, fault: str | None) -> list[Transition]:
    """Return one turn's minimum-cost transition for each state pair, including any insertions before the turn."""
    best: dict[tuple[int, int], Transition] = {}
    for source, state, insertion_cost, insertions in _insertion_transitions():
        targets = {DELETE: state}
        if fault not in (BLANK, DUPLICATE):
            targets[REROLE] = TRANSITIONS[state][get_expected_role(state)[0]]
            if initial in TRANSITIONS[state]:
                targets[KEEP] = TRANSITIONS[state][initial]
        for edit, target in targets.items():
            cost = EDIT_COSTS[edit] + (
                TRUNCATION_COST if fault == TRUNCATED and edit != DELETE else 0
            )
            transition = Transition(
                source, target, insertion_cost + cost, insertions + edit
            )
            best[source, target] = min(
                transition, best.get((source, target), transition)
            )
    return sorted(best.values(), key=lambda transition: transition.cost)


@cache
def _final_transitions() -> list[Transition]:
    return [
        transition._replace(target=END)
        for transition in _insertion_transitions()
        if transition.target in COMPLETE_STATES
    ]


def _insertion_transitions() -> Iterator[Transition]:
    """Yield transitions for zero to two insertions from each state. A third would reach the same state as the first."""
    for source in TRANSITIONS:
        state = source
        for count in range(3):
            yield Transition(source, state, count * EDIT_COSTS[INSERT], count * INSERT)
            state = TRANSITIONS[state][get_expected_role(state)[0]]
