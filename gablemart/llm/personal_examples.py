"""A small synthetic training set for the PII tagger, for users without labelled data.

The tagger's only features are word shapes and cue words, so random letters can serve as words.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from gablemart.llm.word_shapes import CUES, is_card_number
from gablemart.session import create_report_df

# Template syntax: # is a digit, ^ an uppercase letter, ~ a word, % a capitalized word, <cue> and
# <Cue> a cue word of that class, <card> 16 Luhn-valid digits, and {kind:...} a labelled span.
PERSONAL_TEMPLATES = (
    "<Title>. {name:%}",
    "<Title>. {name:% %}",
    "<Title> {name:% %}",
    "<Title> {name:% ^. %}",
    "<Title>. {name:% %-%}",
    "<Naming>: {name:% %}",
    "<naming> is {name:% %}",
    "<naming> {name:% %}",
    "{address:## % <Street>}",
    "{address:### % <Street>}",
    "{address:# % % <Street>}",
    "{address:#### % <Street>}",
    "{contact:(###) ###-####}",
    "{contact:###-###-####}",
    "{contact:###.###.####}",
    "{contact:+# (###) ###-####}",
    "{contact:+## ## #### ####}",
    "<Phone>: {contact:### ### ####}",
    "<phone> {contact:###-####}",
    "<Phone>: {contact:##########}",
    "{contact:~.~@~.~}",
    "{contact:~ <at> ~ <dot> ~}",
    "{contact:~.~ <at> ~.~}",
    "{account:<card>}",
    "{account:<card>} {account:<card>}",
    "<Account>: {account:################}",
    "{account:#### #### #### ####}",
    "{account:####-####-####-####}",
    "{account:###-##-####}",
    "{account:^^## #### #### #### #### ##}",
    "{account:^^####################}",
    "<Account>: {account:#########}",
    "<account> {account:^########}",
)
NEGATIVE_TEMPLATES = (
    *(
        "% %",
        "% % %",
        "~. % %",
        "% ^. %",
        "%: % %",
        "%, % %",
        "% %-%",
        "## % %",
        "# % ~",
    ),
    *(
        "% % % % %",
        "% % % % % % % % % % % %",
        "# % % % % % %",
        "%. %. %. %.",
        "^ ^ ^ ^",
        "%, %, %",
    ),
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "########",
        "#########",
        "##########",
    ),
    *("############", "################", "~ ################", "##################"),
    *(
        "#############",
        "#,###",
        "#,###,###",
        "##.##",
        "$###.##",
        "#.#",
        "#.#.#",
        "###.##.#.###",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "####-####",
        "##:##",
        "(####)",
        "(###)",
        "###-###",
    ),
    *(
        "#### ####",
        "#### #### ####",
        "## ## ## ##",
        "### ### ###",
        "% (~) #### % %",
        "% ##, ####",
    ),
    *(
        "^^ ^^-^^ #.#",
        "^^^^!! ^^!!",
        "~ | % | ~",
        "~&&& ~***",
        "^^##",
        "~_~",
        "~.~",
        "~://~.~/~",
    ),
    *('~ = "##~#~###~##~####~#"', "~-~", "(~)", "@~", "^^^^ ^^^"),
    *(
        "<title> ~",
        "<naming> ~",
        "<Naming> ~",
        "<naming> is ~",
        "<street> ~",
        "% <Street>",
    ),
    *(
        "<phone> ~",
        "<Phone> ~",
        "<phone> ##",
        "<account> ~",
        "<account> ####",
        "## ~ <street>",
    ),
)

SCHEMA = "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"


def _fill_template(template: str, rng: random.Random) -> str:
    def replace_placeholder(match: re.Match) -> str:
        if match[1] == "card":
            prefix = "".join(rng.choices(string.digits, k=15))
            return next(
                filter(is_card_number, (prefix + digit for digit in string.digits))
            )
        if cue_class := match[1]:
            cue = rng.choice(CUES[cue_class.lower()].split())
            return cue.capitalize() if cue_class.istitle() else cue
        if match[0] in "#^":
            return rng.choice(
                string.digits if match[0] == "#" else string.ascii_uppercase
            )
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        return word.capitalize() if match[0] == "%" else word

    return re.sub(r"<(\w+)>|[#^~%]", replace_placeholder, template)


def _generate_example(
    templates: list[str], rng: random.Random
) -> tuple[str, list[dict]]:
    """Render the templates within a line of filler text and return it with its labelled spans."""

    def generate_filler() -> list[str]:
        words = ("~", "~,", "~.", "~. %", "%", "%.", "^")
        return rng.choices(words, (20, 2, 1, 3, 1, 1, 1), k=rng.choice((0, 1, 2, 3, 4)))

    line = generate_filler()
    for template in templates:
        line += [
            template + rng.choice((" ~", " ~", " ~", ",", ".")),
            *generate_filler(),
        ]
    line = " ".join(line).removesuffix(" ~")
    text, spans = "", []
    for unlabelled, kind, labelled in re.findall(
        r"([^{]*)(?:\{(\w+):([^}]*)\})?", line
    ):
        text += _fill_template(unlabelled, rng)
        start = len(text)
        text += _fill_template(labelled, rng)
        if kind:
            spans.append({"kind": kind, "start": start, "end": len(text)})
    return text, spans


def generate_synthetic_examples(
    spark: SparkSession, count: int = 800, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ``spans``, each from one PII and one negative template."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        templates = [
            choices[i % len(choices)]
            for choices in (PERSONAL_TEMPLATES, NEGATIVE_TEMPLATES)
        ]
        rows.append(_generate_example(rng.sample(templates, 2), rng))
    return create_report_df(spark, rows, SCHEMA)
