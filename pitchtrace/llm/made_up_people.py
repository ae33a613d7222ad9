"""Generate synthetic training examples for the PII model when a corpus has no labeled data.

Synthetic PII is inserted between words sampled from the corpus, along with hard negatives:
dates, versions, prices, serial numbers and numbers with invalid check digits.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchtrace.llm.span_features import STREETS, TITLES, iban_remainder, passes_luhn
from pitchtrace.llm.tables import bounded_sample

# Template placeholders: # is a digit, ~ a number below 256, w/W a lowercase/capitalized word,
# h/H a few lowercase/uppercase hex digits, T a title, S a street suffix, ? a valid check digit
# and ! an invalid one.
FORMATS = {
    "email": (
        "w@w.w",
        "w.w@w.w",
        "w.##@w#.w.w",
        "w [at] w [dot] w",
        "w.w [at] w [dot] w",
        "w(at)w.w",
        "w[at]w[dot]w",
        "w (at) w (dot) w",
        "w at w dot w",
        "w.w at w dot w",
        "w AT w DOT w",
        "w @ w.w",
        "w## at w dot w",
    ),
    "ip": (
        "~.~.~.~",
        "~[.]~[.]~[.]~",
        "2###:h:h:h:h:h:h:h",
        "2###:h::h:h",
        "fe80::h:h:h:h",
    ),
    "card": (
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "37############?",
        "34## ###### ####?",
        "36###########?",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0#### ######",
    ),
    "iban": (
        "DE?? #### #### #### #### ##",
        "FR?? #### #### #### #### #### ###",
        "ES??####################",
        "DE??##################",
        "GB?? BANK #### #### #### ##",
    ),
    "ssn": ("###-##-####",),
    "name": ("T. W W", "T W W", "T. W", "T W", "T. W W-W"),
    "address": ("~ W S", "#### W S", "~ W W S"),
}
HARMLESS_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "########",
    "#.#",
    "#.##.#",
    "v#.#",
    "CC BY-SA #.#",
    "##%",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "####-####",
    "$#,###.##",
    "# ### ###",
    "978-#-###-#####-#",
    "#.#.#.#.#",
    "9##.~.7##.~",
    "hhhhhhhhhhhh",
    "w#",
    "@w",
    "w at w",
    "w dot w",
    "at ##:##",
    "## W",
    "#### W W",
    "(####)",
    "W S",
    "T w",
    "w_##",
    "HHHHHH",
    "HHHHHHHHHHHH",
    "AB##################",
    "w.w",
    "w.w.w",
    "w.w_w.w",
    "w. W at w",
    "w at w. W",
    "###############!",
    "###############!",
    "#### #### #### ###!",
    "##############!",
)
# Words that commonly precede each kind of entity.
CONTEXT_PREFIXES = {
    "email": ("email", "mail:", "contact"),
    "ip": ("ip", "host", "from"),
    "card": ("card", "visa", "card:"),
    "phone": ("call", "tel:", "phone", "fax"),
    "iban": ("iban", "IBAN:", "account"),
    "ssn": ("ssn", "SSN:"),
    "name": ("dear", "by", "with"),
    "address": ("at", "address:", "to"),
    None: ("version", "order", "page", "isbn", "on", "at", "from", "to", "by", "id:"),
}

PASSAGE_CHARACTERS = 200

# Matches corpus words that may be part of real PII and must not be used as negative examples.
_POSSIBLE_PII = re.compile(rf"[0-9@]|\b(?:{'|'.join(TITLES)}|dot|DOT)\b")
_PUNCTUATION = [
    *[("", "")] * 6,
    ("", "."),
    ("", ","),
    ("", "!"),
    ('"', '"'),
    ("(", ")"),
]
_FALLBACK_WORDS = (
    "the quick brown fox, it was said, jumps over a lazy dog. Then all is well.".split()
)


def generate_synthetic_examples(
    documents: DataFrame, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans`` from passages of up to ``count`` documents."""
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    max_start = F.greatest(F.length(text) - PASSAGE_CHARACTERS, F.lit(1))
    passage = F.substring(text, F.pmod(F.hash(text), max_start) + 1, PASSAGE_CHARACTERS)
    sample = bounded_sample(
        documents.select("doc_id", passage.alias("passage")), count, "doc_id"
    )
    passages = sorted(row.passage for row in sample.collect())
    rng = Random(seed)
    examples = [
        _generate_example(rng, rng.choice(passages or [""])) for _ in range(count)
    ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return documents.sparkSession.createDataFrame(examples, schema)


def _generate_example(
    rng: Random, passage: str
) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate an example with one or two synthetic values surrounded by non-PII words."""
    words = [
        word
        for word in passage.split()
        if len(word) < 20 and not _POSSIBLE_PII.search(word)
    ]
    words = words if len(words) >= 8 else _FALLBACK_WORDS

    def sample_words(min_words: int) -> list[str]:
        start = rng.randrange(len(words))
        return words[start : start + rng.randint(min_words, 4)]

    text, spans = " ".join([*sample_words(0), ""]), []
    for _ in range(rng.choice([1, 1, 2])):
        kind = rng.choice(list(FORMATS)) if rng.random() < 0.6 else None
        if rng.random() < 0.25:
            text += f"{rng.choice(CONTEXT_PREFIXES[kind])} "
        opening, closing = rng.choice(_PUNCTUATION)
        value = _fill_template(
            rng, rng.choice(FORMATS.get(kind, HARMLESS_FORMATS)), words
        )
        if kind:
            spans.append((kind, len(text + opening), len(text + opening + value)))
        text += " ".join([opening + value + closing, *sample_words(0), ""])
    return text.rstrip(), spans


def _fill_template(rng: Random, template: str, words: list[str]) -> str:
    vocabulary = [
        word.lower() for word in words if word.isalpha() and len(word) > 2
    ] or ["name"]
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: str(rng.randrange(1, rng.choice([10, 100, 256, 256]))),
        "w": lambda: rng.choice(vocabulary),
        "W": lambda: rng.choice(vocabulary).capitalize(),
        "h": lambda: f"{rng.getrandbits(rng.choice([8, 16, 16])):x}",
        "H": lambda: f"{rng.getrandbits(16):X}",
        "T": lambda: rng.choice(TITLES),
        "S": lambda: rng.choice(STREETS),
    }
    value = re.sub(r"[#~wWhH]|\b[TS]\b", lambda match: generators[match[0]](), template)
    if "??" in value:
        remainder = iban_remainder(value.replace("??", "00").replace(" ", ""))
        return value.replace("??", f"{98 - remainder:02d}")
    if value[-1] in "?!":
        digits = re.sub(r"\D", "", value)
        should_pass = value[-1] == "?"
        check_digits = [
            digit
            for digit in string.digits
            if passes_luhn(digits + digit) == should_pass
        ]
        return value[:-1] + rng.choice(check_digits)
    return value
