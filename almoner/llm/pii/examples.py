"""Synthetic sentences with labelled PII, for training when real labelled text cannot be retained.

All values are randomly generated rather than taken from real people. Dates, prices, versions and similar values are
mixed in unlabelled as hard negatives, so that the model also learns to ignore text that only resembles PII.
"""

import string
from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from almoner.llm.pii.patterns import extract_digits, passes_luhn
from almoner.llm.pii.segments import NAME_PARTICLES, SECRET_NAMES, STREET_WORDS, TITLES
from almoner.llm.tasks import map_batches

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Template placeholders: # is a digit, % a nonzero digit, ^ a capital, ~ a hex digit, * a letter or digit, ! a capital or
# digit, ¶ punctuation, ¤ a word, § a capitalised word and ¬ a name particle. « and » delimit the entity.
FAMILY_NAME_TEMPLATES = (
    *["§"] * 8,
    "^. §",
    "§-§",
    "^'§",
    "^’§",
    "^'§-§",
    "Mc§",
    "¬ §",
    "¬ ¬ §",
)
NAME_TEMPLATES = (
    *(f"§ {name}" for name in FAMILY_NAME_TEMPLATES),
    *FAMILY_NAME_TEMPLATES,
)
NAME_CUES = (
    *(title + "." * (len(title) < 4) for title in TITLES),
    "Mr",
    "Prof.",
    "Name:",
    "my name is",
    "My name is",
)
PASSWORD_TEMPLATES = (
    "****¶***¶*",
    "§#¶#¶¤",
    "*¶****¶*¶**",
    "¶¤¶§##",
    "¤-¤-¤-¤",
    "¤-¤-¤",
    "¤_¤_##",
    "§.§.§#",
)
CARD_TEMPLATES = (
    "4###############",
    "%###############",
    "5### #### #### ####",
    "4###-####-####-####",
    "37## ###### #####",
    "34#############",
)
ENTITY_TEMPLATES = {
    "mailbox": (
        "«¤ [at] ¤ [dot] com»",
        "«¤.¤ (at) ¤ (dot) org»",
        "«¤[at]¤.net»",
        "«¤(at)¤.de»",
        "«¤ at ¤ dot com»",
        "«¤ AT ¤ DOT org»",
        "«¤## @ ¤.com»",
        "«¤.¤@¤.fr»",
    ),
    "host": (
        "«~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~»",
        "«2001:db8::~~~~:~~~»",
        "«fe80::~~~~:~~~~:~~~~:~~~~»",
    ),
    "account": (
        *(f"«{card}»" for card in CARD_TEMPLATES),
        "«^^## #### #### #### #### ##»",
        "IBAN «^^####################»",
    ),
    "telephone": (
        "«(%##) ###-####»",
        "«%##-###-####»",
        "call «%##.###.####»",
        "«+1 (%##) ###-####»",
        "«+%# ## #### ####»",
        "Tel. «0%# #######»",
        "«0% ## ## ## ##»",
    ),
    "identity": (
        "«%##-##-####»",
        "SSN: «%##-##-####»",
        "passport «^########»",
        "DNI «########^»",
    ),
    "secret": (
        *(f"{name}=«{'~' * size}»" for name in SECRET_NAMES for size in (12, 20)),
        *(
            f'{name} = "«{value}»"'
            for name in SECRET_NAMES
            for value in ("~" * 40, "*" * 20)
        ),
        *(
            f"{name}: «{value}»"
            for name in SECRET_NAMES[:3]
            for value in ("*" * 10, "¤##")
        ),
        *(
            f"{name}{separator}«{value}»"
            for name in SECRET_NAMES[:3]
            for separator in ("=", ": ")
            for value in PASSWORD_TEMPLATES
        ),
        f"API_KEY=«{'*' * 32}»",
        f"Bearer «{'*' * 40}»",
        f"«ghp_{'*' * 36}»",
        *(f"«{prefix}{'!' * 16}»" for prefix in ("AKIA", "AKIA", "ASIA")),
        f"«AKIA{'^' * 16}»",
    ),
    "person": tuple(f"{cue} «{name}»" for cue in NAME_CUES for name in NAME_TEMPLATES),
    "address": (
        *(
            f"«{number} § {street}»"
            for number, street in zip(("%", "%#", "%##", "%###") * 3, STREET_WORDS)
        ),
        *(f"«%## § § {street}»" for street in STREET_WORDS[:3]),
        "«%# rue §»",
        "«Calle § %#»",
    ),
}
NEGATIVE_TEMPLATES = (
    *(
        "%",
        "%#",
        "%##",
        "19##",
        "20##",
        "%####",
        "%#####",
        "%,###",
        "%##,###,###",
        "#.##",
        "$%#.##",
        "%# €",
    ),
    *(
        "§ §, Version %.#.",
        "version %",
        "v%.#.##",
        "%.#.#",
        "^^^-%.#",
        "§ § §",
        "Copyright (c) 20## § §",
    ),
    *(
        "20##-0%-1#",
        "%/%#/20##",
        "1#.0%.20##",
        "1#:##",
        "1#:##:##",
        "19##-20##",
        "pp. %##-%##",
        "%# § 20##",
    ),
    *(
        "% %# %## %#",
        "(20##)",
        "[%#]",
        "Chapter %# § §",
        "%# ¤ ¤",
        "%# §",
        "order %#######",
        "ISBN 978-#-###-#####-#",
    ),
    *(
        f"commit {'~' * 40}",
        f"sha256 {'~' * 64}",
        "^" * 20,
        "^" * 24,
        "@¤",
        "¤ at ¤",
        "the dot ¤",
        "name is ¤",
    ),
    *(
        "the key is ¤",
        "password is ¤",
        "key: ¤ ¤",
        "token = ¤(¤)",
        "¤=%#",
        "name: ¤",
        "Madame ¤",
        "Herr ¤",
    ),
)

_TEMPLATE_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[1:],
    "^": string.ascii_uppercase,
    "~": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
    "!": string.ascii_uppercase + string.digits[2:8],
    "¶": "!#$%&*+-./?@^_~",
    "¬": NAME_PARTICLES,
}
_COMMON_WORDS = "the of and to in is at on for st way der die und le la les et de des el que en".split()
_ARROW_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled sentences, deterministically for a given seed."""

    def generate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                generate_synthetic_example(Random(f"{seed}/{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, _ARROW_SCHEMA)

    return map_batches(spark.range(count), generate, EXAMPLE_SCHEMA)


def generate_synthetic_example(rng: Random) -> dict:
    """Generate a ``text`` of filler words around a few entities and hard negatives, with the entities' ``spans``."""
    text, spans = _generate_filler(rng), []
    for _ in range(rng.randint(1, 3)):
        draw = rng.random()
        if draw < 0.06:
            text += _with_check_digit(
                _fill_template(rng.choice(CARD_TEMPLATES), rng), valid=False
            )
        elif draw < 0.4:
            text += _fill_template(rng.choice(NEGATIVE_TEMPLATES), rng)
        else:
            kind = rng.choice(list(ENTITY_TEMPLATES))
            prefix, value, suffix = (
                _fill_template(rng.choice(ENTITY_TEMPLATES[kind]), rng)
                .replace("»", "«")
                .split("«")
            )
            if kind == "account" and value[0].isdigit():
                value = _with_check_digit(value, valid=True)
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
            text += prefix + value + suffix
        text += rng.choice((" ", " ", " ", ", ", ". ", ".\n")) + _generate_filler(rng)
    return {"text": text.rstrip(), "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol in "¤§":
            return _word(rng) if symbol == "¤" else _word(rng).capitalize()
        return rng.choice(_TEMPLATE_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))


def _with_check_digit(number: str, valid: bool) -> str:
    """Replace the last digit so that the number passes the Luhn check if ``valid``, and fails it otherwise."""
    candidates = (number[:-1] + digit for digit in string.digits)
    return next(
        candidate
        for candidate in candidates
        if passes_luhn(extract_digits(candidate)) == valid
    )


def _word(rng: Random) -> str:
    syllables = (
        rng.choice("bcdfghklmnprstvwz") + rng.choice("aaeeiioouéü")
        for _ in range(rng.randint(1, 5))
    )
    return "".join(syllables) + rng.choice(("", "n", "r", "s", "th"))


def _generate_filler(rng: Random) -> str:
    text = ""
    for _ in range(rng.randint(0, 5)):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else _word(rng)
        [apply_case] = rng.choices((str.lower, str.capitalize, str.upper), (16, 3, 1))
        [separator] = rng.choices(
            (" ", ", ", ". ", "\n", "!!! ", " | ", ": ", "-"), (30, 4, 4, 1, 1, 1, 1, 1)
        )
        text += apply_case(word) + separator
    return text.removesuffix("-") + " " * text.endswith("-")
