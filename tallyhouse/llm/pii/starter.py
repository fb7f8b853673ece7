"""A small synthetic training set for the tagger, for teams that have no labelled data yet.

It is generated from the templates below with a fixed seed. All names, numbers, addresses and secrets are fictitious.
In a template, ``«»`` delimits the PII span, ``{...}`` is a random word or number, and ``#`` is a random digit.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.pii.patterns import Span
from tallyhouse.operators.frames import create_local_df

LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

_PII_TEMPLATES = {
    "name": (
        *(
            f"{title} «{{name}}»"
            for title in ("Mr.", "Mr", "Mrs.", "Ms.", "Dr.", "Prof.", "Herr", "Frau")
        ),
        *(
            f"{title} «{{name}}»"
            for title in ("Monsieur", "Madame", "Señor", "Señora", "Surname:")
        ),
    ),
    "address": (
        *(
            f"«{{n}} {{name}} {road}»"
            for road in ("Street", "Road", "Avenue", "Lane", "Boulevard")
        ),
        *("«{n} rue {Word}»", "«Calle {Word} {n}»", "«{Word} Straße {n}»"),
    ),
    "email": (
        *(
            "«{word}@{word}.{tld}»",
            "«{word}.{word}@{word}.{tld}»",
            "«{word}.##@{word}#.{word}.{tld}»",
        ),
        *(
            "«{word} [at] {word} [dot] {tld}»",
            "«{word}(at){word}(dot){tld}»",
            "«{word} at {word} dot {tld}»",
        ),
    ),
    "phone": (
        *(
            "«+# (###) ###-####»",
            "«+## ## #### ####»",
            "«(###) ###-####»",
            "«###-###-####»",
            "«###.###.####»",
        ),
        *(
            "Tel. «0# ## ## ## ##»",
            "phone: «0### #######»",
            "mobile «### ### ###»",
            "fax «0##/#######»",
        ),
    ),
    "ip": (
        "«{byte}.{byte}.{byte}.{byte}»",
        "«{h}:{h}:{h}:{h}:{h}:{h}:{h}:{h}»",
        "«{h}:{h}::{h}:{h}»",
    ),
    "id_number": (
        "«###-##-####»",
        "SSN «###-##-####»",
        "passport «{A}########»",
        "IBAN «{A}{A}####################»",
    ),
    "secret": (
        *(
            'token = "«{hex}»"',
            'TOKEN = "«{HEX}»"',
            "api_key={q}«{key}»{q}",
            'secret: "«{key}»"',
            "Bearer «{key}»",
        ),
        *("token=«{hex}»", "password: «{password}»", 'password = "«{password}»"'),
    ),
}
# Negative examples: numbers and names that are not PII.
_NON_PII_TEMPLATES = (
    *(
        "{n}",
        "{n} {word} {n}",
        "in 19##",
        "(20##)",
        "20##-##-##",
        "##/##/20##",
        "##.##.20##",
        "##:##",
        "##:##:##",
    ),
    *(
        "#.#",
        "Version #.#.",
        "version #.",
        "v#.#.#",
        "{Word} #.#",
        "{A}{A} {A}{A}-{A}{A} #.#.",
        "{A}{A}{A}-#-{Word}",
    ),
    *(
        "##.#%",
        "$###.##",
        "#,###,###",
        "pages ###-###",
        "19##-19##",
        "[{n}]",
        "{Word} {n}",
        "{n} {Word} {word}",
    ),
    *(
        "order {long}",
        "{long}",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "{long} {long}",
    ),
    *(
        "ISBN 978-#-###-#####-#",
        "commit {hex}",
        "{word}#",
        "{word} = {n}",
        '{word} = "{word}"',
        "at ##:##",
    ),
    *(
        "{word}.{tld}",
        "https://www.{word}.{tld}/{word}/{n}",
        "(c) 20## {name}",
        "{n} {name}",
        "{n}. {name}",
    ),
)
_COMMON_WORDS = (
    "the of and to in is at on by for a der die und le la les de el que y en".split()
)
_NOISE = ("", "", "", "", "", "", "", "!!", "***", "###", "%%", " |")


def build_synthetic_table(spark: SparkSession) -> DataFrame:
    """Return the synthetic examples as a DataFrame with ``text`` and ``spans`` columns."""
    return create_local_df(spark, generate_synthetic_examples(), LABELLED_TEXT_SCHEMA)


def generate_synthetic_examples(
    n_rows: int = 2_000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short passages, half containing PII and half containing hard negatives that resemble it."""
    rng = Random(seed)
    pii_templates = [
        (kind, template)
        for kind, templates in _PII_TEMPLATES.items()
        for template in templates
    ]
    examples = []
    for row in range(n_rows):
        kind, template = (
            pii_templates[row // 2 % len(pii_templates)]
            if row % 2
            else ("", _NON_PII_TEMPLATES[row // 2 % len(_NON_PII_TEMPLATES)])
        )
        noise = rng.choice(_NOISE)
        snippet = _fill_template(template, rng) + (
            noise or rng.choice(("", "", "", ".", ","))
        )
        annotated = " ".join(
            [*_random_prose(noise, rng), snippet, *_random_prose(noise, rng)]
        )
        spans = (
            [Span(kind, annotated.index("«"), annotated.index("»") - 1)] if kind else []
        )
        examples.append((re.sub("[«»]", "", annotated), spans))
    return examples


def _fill_template(template: str, rng: Random) -> str:
    def random_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    quote = rng.choice(("", '"', "'"))
    alphanumeric = string.ascii_letters + string.digits
    generators = {
        "word": lambda: _random_word(rng),
        "Word": lambda: _random_word(rng).title(),
        "name": lambda: " ".join(
            _random_word(rng).title() for _ in range(rng.randint(1, 2))
        ),
        "tld": lambda: rng.choice(("com", "org", "net", "edu")),
        "n": lambda: str(rng.randint(1, 10 ** rng.randint(1, 4))),
        "byte": lambda: str(rng.randint(0, rng.choice((9, 255, 255)))),
        "long": lambda: random_string(string.digits, *range(5, 20)),
        "A": lambda: random_string(string.ascii_uppercase, 1),
        "h": lambda: random_string("0123456789abcdef", 3, 4, 4),
        "hex": lambda: random_string("0123456789abcdef", 32, 40, 64),
        "HEX": lambda: random_string("0123456789ABCDEF", 32, 40, 64),
        "key": lambda: random_string(alphanumeric, 19, 24, 36, 48)
        + random_string(string.digits, 1),
        "password": lambda: random_string(alphanumeric, 5, 7, 9, 12)
        + random_string(string.digits, 1),
        "q": lambda: quote,
    }
    return re.sub(
        r"\{(\w+)\}|#",
        lambda match: (
            generators[match[1]]() if match[1] else random_string(string.digits, 1)
        ),
        template,
    )


def _random_prose(noise: str, rng: Random) -> list[str]:
    words = []
    for _ in range(rng.choice((0, 2, 4, 6, 8, 8))):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _random_word(rng)
        word = (
            word.upper()
            if noise == "!!"
            else word.title() if rng.random() < 0.15 else word
        )
        words.append(word + rng.choices(("", ",", "."), (10, 1, 1))[0] + noise)
    return words


def _random_word(rng: Random) -> str:
    length = rng.choice((3, 4, 4, 5, 6, 7, 8, 9, 11, 14, 18))
    return "".join(
        rng.choice("aeiou" if i % 2 else "bcdfghklmnprstvw") for i in range(length)
    )
