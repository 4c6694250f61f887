"""A small synthetic dataset for training the PII tagger until you have your own labelled data.

All names, addresses and numbers are generated from the templates below.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.shapes import CUE_WORDS
from tillwatch.llm.spans import SPANS_TYPE, Span

# Templates for each PII kind. Square brackets mark the PII span. Placeholders: "#" is a digit,
# "w" a lowercase word, "W" a capitalized word, "U" an uppercase word and {name} a cue word.
PII_TEMPLATES = {
    "email": (
        "[w@w.w]",
        "[w.w@w.w]",
        "[w.##@w#.w.w]",
        "[W.W@w-w.w]",
        "<[w_w##@w.w.w]>",
        "[w+w@w.w]",
    ),
    "ip": (
        "[###.###.#.##]",
        "[##.#.#.###]",
        "[###.##.###.###]",
        "[#.#.#.#]",
        "[##.###.##.#]:####",
    ),
    "card": (
        "[################]",
        "[#### #### #### ####]",
        "[####-####-####-####]",
        "{card} [#### ###### #####]",
        "{card}: [###############]",
    ),
    "phone": (
        "[+# (###) ###-####]",
        "[(###) ###-####]",
        "[###-###-####]",
        "[###.###.####]",
        "[+## ## #### ####]",
        "[+###########]",
        "[+#-###-###-####]",
        "[+## ### #######]",
        "{phone}: [#### ######]",
        "{phone} [###-####]",
        "{phone}: [##########]",
    ),
    "ssn": ("[###-##-####]",),
    "name": ("{Title}. [W W]", "{Title} [W W]", "{Title}. [W]", "{Title} [W]"),
    "address": (
        "[### W {Street}]",
        "[## W {Street}]",
        "[#### W {Street}]",
        "[# W {Street}]",
    ),
}
# Non-PII text with word shapes similar to PII.
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#.#",
    "#.#.#",
    "##.##",
    "#,###",
    "##%",
    "$##.##",
    "(####)",
    "(##)",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##",
    "####-####",
    "# + #",
    "+##",
    "w-#.#",
    "{number} #.#.#",
    "{Number} #",
    "{number} ###-####",
    "{number} ##########",
    "{Number} #.#",
    "w.w",
    "w.w.w",
    "w://w.w/w",
    "@w",
    "w-w",
    "w'w",
    "w_w",
    "w##",
    "#w##w#w###",
    'w = "#w#w##w"',
    "W W",
    "W W W",
    "W, W",
    "## W",
    "#### W W",
    "### W w",
    "U",
    "U U",
    "U-U #.#",
    "U!!",
    "w | w",
    "w***",
    "w%%%",
    "w&&& w$$$",
    "(w)",
    "W: w",
    "{street}",
    "{phone}",
    "{card}",
    "{title}",
    "w; w?",
)
# Filler text templates and their sampling weights.
FILLER_TEMPLATE_WEIGHTS = {
    "w": 12,
    "W": 2,
    "w. W": 2,
    "W. W": 2,
    "W. W W": 2,
    "w. W W": 1,
}


def generate_pii_examples(
    spark: SparkSession, n_rows: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``n_rows`` short texts labelled with PII ``spans`` for ``train_pii_tagger``."""
    rng = random.Random(seed)
    examples = [_generate_example(rng) for _ in range(n_rows)]
    schema = pa.schema([("text", pa.string()), ("spans", SPANS_TYPE)])
    return spark.createDataFrame(pa.Table.from_pylist(examples, schema))


def _generate_example(rng: random.Random) -> dict:
    kind = rng.choice(list(PII_TEMPLATES))
    fillers = rng.choices(
        list(FILLER_TEMPLATE_WEIGHTS),
        list(FILLER_TEMPLATE_WEIGHTS.values()),
        k=rng.randint(0, 8),
    )
    templates = [
        rng.choice(PII_TEMPLATES[kind]),
        *rng.choices(HARD_NEGATIVE_TEMPLATES, k=2),
        *fillers,
    ]
    rng.shuffle(templates)
    punctuated = (
        template + rng.choices(["", ".", ","], [10, 1, 1])[0] for template in templates
    )
    annotated = re.sub(
        r"\{\w+\}|[#wWU]",
        lambda match: _fill_placeholder(match[0], rng),
        " ".join(punctuated),
    )
    span = Span(kind, annotated.index("["), annotated.index("]") - 1, "label")
    return {"text": re.sub(r"[][]", "", annotated), "spans": [span]}


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder == "#":
        return rng.choice(string.digits)
    if placeholder.startswith("{"):
        word = rng.choice(CUE_WORDS[placeholder[1:-1].lower()])
    else:
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
    if placeholder == "U":
        return word.upper()
    return word if placeholder.islower() else word.capitalize()
