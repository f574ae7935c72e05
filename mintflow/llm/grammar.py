"""A grammar of insults and threats, made of five finite-state transducers.

Each one reads classes of words, one symbol a word, and writes a symbol for each it reads:

1. insults: single words, and phrases such as "waste of space";
2. threats: a verb with whom it threatens ("hurt you", "make them pay"), never a verb alone;
3. targets: tells at the end of a clause whether it names someone;
4. negation: marks what follows a negation in its clause;
5. reported speech: marks what follows a verb of speech in its sentence.

They are composed into one, so a text is read once, with one table access a word.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

#: Words of each class in English, German, French and Spanish; all others are "o".
CLASS_WORDS = {
    # whom an insult or threat is for; "d" may stand before a threat's verb, "v" is no object of a threat
    "y": "you yourself they them these those he him she her du ihr sie tu toi ils elles tú ti usted ustedes ellos ellas",
    "d": "dich dir euch vous te os",
    "v": "your yours dein deine euer votre vos vuestro",
    "q": "all both each every of everyone alle tous toutes todos todas a",
    "n": "not no never nobody none nor neither cannot without nicht kein keine nie niemals ne pas jamais aucun nunca "
    "jamás ningún tampoco",
    "r": "said says say told tells wrote writes called quoted claimed reported sagte sagt schrieb nannte dit disait écrit "
    "appelé dijo dice escribió llamó",
    "k": "kill hurt murder destroy stab shoot strangle beat burn töten umbringen verletzen schlagen tuer frapper "
    "détruire blesser matar golpear destruir herir",
    "m": "make watch see let lasse lass faire laisser hacer haré",
    "f": "will shall gonna ll werde wirst werden werdet vais vas va allez voy vas vais van",
    "p": "pay bezahlen büßen payer pagar",
    "s": "suffer regret bleed die leiden bereuen bluten sterben souffrir regretter saigner mourir sufrir lamentar sangrar morir",
    "i": "idiot moron stupid scum loser trash pathetic worthless disgusting vermin imbecile dummkopf abschaum crétin ordure "
    "imbécil basura",
    "w": "waste piece sack bunch stück haufen tas bout pedazo",
    "g": "de von",
    "x": "space garbage filth dirt oxygen dreck merde mierda",
    ",": ", ; :",
    ".": ". ! ? \n",
}
ALPHABET = "o" + "".join(CLASS_WORDS)

#: Each place of a pattern lists the classes that may stand there.
INSULT_PATTERNS = [("w", "qg", "x"), ("w", "x")]
THREAT_PATTERNS = [
    ("k", "yd"), ("k", "q", "yd"), ("k", "q", "q", "yd"),  # kill (all (of)) you
    ("d", "k"), ("d", "f", "k"), ("d", "f", "q", "k"),  # dich töten, te voy a matar
    ("m", "yd", "ps"), ("y", "f", "s"), ("y", "f", "o", "s"),  # make you pay, you will regret, du wirst es bereuen
]

#: What the composed transducer writes for a match: (threat, negated, reported); for the end of a clause: whether it has a target.
MATCHES = {
    "i": (0, 0, 0), "T": (1, 0, 0), "j": (0, 1, 0), "U": (1, 1, 0), "a": (0, 0, 1), "A": (1, 0, 1), "b": (0, 1, 1), "B": (1, 1, 1),
}
CLAUSE_ENDS = {",": 0, ".": 0, ";": 1, "!": 1}

Step = Callable[[str, str], tuple[str, str]]


def phrases(patterns: list[tuple[str, ...]], written: str) -> Step:
    """A transducer that writes ``written`` in place of the last symbol of each pattern.

    Its state is the longest start of a pattern that it has just read.
    """
    whole = {"".join(p) for places in patterns for p in product(*places)}
    starts = {p[:n] for p in whole for n in range(len(p))}

    def step(state: str, symbol: str) -> tuple[str, str]:
        ends = [(state + symbol)[n:] for n in range(len(state) + 2)]
        return next(e for e in ends if e in starts), written if whole.intersection(ends) else symbol

    return step


def following(opening: str, closing: str, written: dict[str, str]) -> Step:
    """A transducer that rewrites symbols behind one of ``opening``, up to and with one of ``closing``."""

    def step(state: str, symbol: str) -> tuple[str, str]:
        after = "" if symbol in closing else "open" if symbol in opening else state
        return after, written.get(symbol, symbol) if state else symbol

    return step


STEPS = (
    phrases(INSULT_PATTERNS, "i"),
    phrases(THREAT_PATTERNS, "T"),
    following("ydvT", ",.", {",": ";", ".": "!"}),
    following("n", ",.;!", {"i": "j", "T": "U"}),
    following("r", ".!", {"i": "a", "T": "A", "j": "b", "U": "B"}),
)


def compose(steps: tuple[Step, ...], alphabet: str) -> dict[str, tuple[dict, str]]:
    """One transducer that does the work of all ``steps`` in turn, as the table row of its first state.

    A row holds for each symbol the next state's row and the symbol written.
    """
    first = ("",) * len(steps)
    rows: dict[tuple[str, ...], dict] = {first: {}}
    todo = [first]
    while todo:
        state = todo.pop()
        for symbol in alphabet:
            written, after = symbol, []
            for step, own in zip(steps, state):
                own, written = step(own, written)
                after.append(own)
            if tuple(after) not in rows:
                rows[tuple(after)] = {}
                todo.append(tuple(after))
            rows[state][symbol] = (rows[tuple(after)], written)
    return rows[first]


GRAMMAR = compose(STEPS, ALPHABET)
