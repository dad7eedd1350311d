"""Synthetic labelled sentences for training the tagger on common PII formats when no labelled data is available.

All names, numbers and credentials are randomly generated.
"""

from __future__ import annotations

import random
import re
import string

from hazardloom.llm.crf import Span
from hazardloom.llm.filler import random_sentence, random_word
from hazardloom.llm.word_shapes import CUE_GROUPS

# Template placeholders: # digit, ^ uppercase letter, ~ hex digit, ` base32 character, ? alphanumeric, § symbol.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "`": string.ascii_uppercase + "234567",
    "?": string.ascii_letters + string.digits,
    "§": "!$&*#",
}
_PII_TEMPLATES = {
    "email": [
        "{a}.##@{a}#.{a}.com",
        "{a}@{a}.org",
        "{a}.{a}@{a}.net",
        "{a}_{a}##@{a}.co.uk",
        "{A}.{A}@{a}-{a}.de",
    ],
    "ip": [
        "##.1##.##.1##",
        "1##.1##.#.##",
        "##.#.#.#",
        "1##.##.1##.##",
        "##.##.1##.1##",
    ],
    "card": [
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "+###########",
        "0## #### ####",
        "0### ### ####",
    ],
    "id_number": ["###-##-####"],
    "account": [
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
        "^^" + "#" * 20,
    ],
    "address": [
        f"{'#' * digits} {name} <Way>"
        for digits in (1, 2, 3, 4)
        for name in ("{A}", "{A} {A}")
    ],
    "secret": ["^^^^" + "`" * 7 + "#" + "`" * 8, "{a}_" + "?" * 17 + "#" + "?" * 18],
}
_PASSWORD_TEMPLATES = "{a}# {a}### {A}#### {A}#{a}#{a}§# {a}§{A}## {A}##§ ????#????? ~~~~~#~~~~~~ #{a}#".split()
_SYMBOL_PASSWORD_TEMPLATES = [
    f"{prefix}§{suffix}"
    for prefix in (
        "{a}#",
        "{A}##",
        "{a}#{A}",
        "{A}#{a}",
        "{a}#{a}-{A}",
        "{A}",
        "???#??",
    )
    for suffix in ("#", "##", "####", "{a}", "{A}", "{a}#", "??#?")
]
_FULL_NAME_TEMPLATES = [
    *["{A} {A}"] * 7,
    "{A} {A}-{A}",
    "{A}-{A} {A}",
    "{A} ^'{A}",
    "{A} Mc{A}",
]
_KEY_TEMPLATES = [
    *("~" * n + "#" for n in (11, 17, 31, 39)),
    *("?" * n + "#" + "?" * n for n in (10, 16, 20)),
]
# Values that are PII only next to cue words, as (kind, templates, contexts). In a context, _ marks the value.
_CUED_TEMPLATES = [
    (
        "name",
        ["{A}", "{A} {A}"],
        ["<Title>. _", "<Title> _", "<Greeting> <Title>. _", "<agent> <Title>. _"],
    ),
    (
        "name",
        _FULL_NAME_TEMPLATES,
        ["{a} <person> _", "<person>, _", "{a} by _", "According to _", "<naming> _"],
    ),
    (
        "name",
        _FULL_NAME_TEMPLATES,
        [
            "<Greeting> _",
            "<greeting> _",
            "<Greeting>, _",
            "my name is _",
            "Name: _",
            "{a} _ <doing>",
        ],
    ),
    ("name", _FULL_NAME_TEMPLATES, ["\n_ <doing>", "{a}. _ <doing>", "{a}, _ <doing>"]),
    (
        "phone",
        [
            "###-####",
            "#### ######",
            "##### ######",
            "### ### ####",
            "###/#######",
            "## ## ## ## ##",
        ],
        ["<calling> _", "<Calling>: _", "<calling> {a} _", "<calling> {a} {a} _"],
    ),
    (
        "secret",
        _PASSWORD_TEMPLATES,
        [
            "<password>=_",
            "<Password>: _",
            "<password> is _",
            '<password> = "_"',
            "<password> _",
        ],
    ),
    (
        "secret",
        _SYMBOL_PASSWORD_TEMPLATES,
        ["<password>=_", "<password>: _", "<password> is _", '<password> = "_"'],
    ),
    (
        "id_number",
        ["^#######", "^########", "^^#######", "#" * 9],
        ["<number> _", "<Number>: _", "<Number> {a} _"],
    ),
    (
        "secret",
        _KEY_TEMPLATES,
        ["<key>=_", "<Key>: _", "<key> _", '<key> = "_"', "<key> is _", "<password>=_"],
    ),
]
# Hard negatives that resemble PII: numbers, dates, capitalised words, technical strings, noise and bare cue words.
_NON_PII_TEMPLATES = [
    *(
        "####",
        "##",
        "#",
        "#.#",
        "#.##.#",
        "##.##.####",
        "####-##-##",
        "##/##/####",
        "##:##",
        "#,###",
        "$##.##",
        "##%",
    ),
    *(
        "version #.#",
        "(####)",
        "####-####",
        "ISBN ###-#-##-######-#",
        "page ###",
        "######",
        "## ## ## ##",
        "#" * 10,
    ),
    *(
        "{A} {A}",
        "{A} {A} {A}",
        "^^^",
        "^^ ^^-^^ #.#",
        "{A} {A}, {A} #.#",
        "## {A} ####",
        "{A} ##",
    ),
    *(
        "{a}-{a}",
        "{A}-{A}",
        "{a}.{a}.com",
        "https://{a}.org/{a}/###",
        "{a}_{a}",
        "{a}={a}",
        '{a} = "{a}"',
        "{a}=##",
    ),
    *("{a}##", "^#", "commit " + "~" * 40),
    *(
        "{U}!! {U}!! {U}.!!",
        "{U} {U}",
        "{U}{U}",
        "{a}*** {a}$$$ {a}%%%",
        "{a} | {A} | {a}",
        "({a})",
        '"{A}"',
        "{a}{A}",
    ),
    *(
        " ".join(["{A}"] * 12),
        " ".join(["{U}"] * 8),
        "{A}. {A} {A}",
        "{A}. {A}. {A}. {A} {A} {A}",
        "{A}, {A}, {A} {A}",
    ),
    *(
        "It. {A} {A}",
        "The. {A}",
        "So. {A} {A} {A}",
        "## {A} {A} {A} {A} {A} {A}",
        "# {A}",
    ),
    *(
        "the <key> {a}",
        "a <key> of {a}",
        "<password> {a}",
        "<calling> {a}",
        "the name of {A}",
        "the <way> to {A}",
    ),
    *(
        "<greeting> the {A}",
        "<password> is {a}",
        "<key> is {a}",
        "{A} is {a}",
        "is {A} {A}",
        "is ##",
        "{a} is {a}#",
    ),
    *(
        "{a}. {A} <doing> {a}",
        "{a} <doing> {a}",
        "<doing> in {A}",
        "{A} <way> {a}",
        "<Way> {a}",
        "{A} {A} <Way> {A}",
    ),
    *(
        "<title> {a}",
        "{a}={a}#",
        "{a}: {a}##",
        "<calling> {a} ####",
        "{A} & {A}",
        "### ###",
        "#### ####",
        "## ###",
    ),
    *(
        "the {A} {A} <doing>",
        "The {A} {A} <doing>",
        "<agent> the {A} {A}",
        "<agent> {a}",
        "<agent> ####",
        "by {A}",
    ),
    *(
        "<person> {a}",
        "<person>. {A} {a}",
        "<person> of the {A} {A}",
        "<naming> {a}",
        "<number> {a}",
        "<number> ##",
    ),
    " ".join(["###", "##", "####", "#", "###", "###", "####", "##"]),
    *(
        "{a}§§§ {a}§§§ {A}§§§",
        "{a},§§§ {a}.§§§ {A}§§§ {a}",
        "§§ {A} {a}",
        "§§§ {A}",
        "§{a} §{A}",
        "§##",
        "{A}§ {a}§",
    ),
]


def _fill_template(template: str, rng: random.Random) -> str:
    """Replace each placeholder in ``template`` with a random value.

    ``{a}`` is any word and ``<group>`` is a cue word from that group. ``{A}`` and ``<Group>`` capitalise the word, and
    ``{U}`` uppercases it.
    """

    def replace_placeholder(match: re.Match) -> str:
        if match[0] in _PLACEHOLDER_ALPHABETS:
            return rng.choice(_PLACEHOLDER_ALPHABETS[match[0]])
        name = match[0][1:-1]
        word = (
            rng.choice(CUE_GROUPS[name.lower()].split())
            if match[0][0] == "<"
            else random_word(rng)
        )
        return (
            word.upper()
            if name == "U"
            else word if name.islower() else word.capitalize()
        )

    return re.sub(r"[#^~`?§]|\{[aAU]\}|<\w+>", replace_placeholder, template)


def generate_training_sentences(
    n: int = 3000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``n`` ``(text, spans)`` pairs of prose with PII and hard negatives inserted at random positions."""
    rng, examples = random.Random(seed), []
    for _ in range(n):
        text, spans = "", []
        for _ in range(3):
            prose = " ".join(
                random_sentence(rng, rng.randint(1, 4))
                for _ in range(rng.randint(1, 3))
            )
            text += rng.choice(
                [
                    f"{prose} ",
                    f"{prose}\n",
                    f"{prose[:-1]} ",
                    f"{prose[:-1].lower()} ",
                    "",
                ]
            )
            if rng.random() < 0.45:
                text += _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
            else:
                kind = rng.choice(list(_PII_TEMPLATES))
                kind, templates, contexts = rng.choice(
                    [rng.choice(_CUED_TEMPLATES), (kind, _PII_TEMPLATES[kind], ["_"])]
                )
                prefix, suffix = (
                    _fill_template(part, rng)
                    for part in rng.choice(contexts).split("_")
                )
                value = _fill_template(rng.choice(templates), rng)
                start = len(text + prefix)
                spans.append(Span(kind, start, start + len(value)))
                # Follow a name with a comma or filler word, since a capitalised word would read as part of the name.
                text += (
                    prefix
                    + value
                    + suffix
                    + (
                        rng.choice((",", f" {random_word(rng)}"))
                        if kind == "name"
                        else ""
                    )
                )
            text += rng.choice([" ", " ", " ", ", ", ". ", "\n"])
        examples.append((text, spans))
    return examples
