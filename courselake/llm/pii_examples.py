"""Generate a small labelled dataset to bootstrap a PII tagger. All names, numbers and secrets are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split, xxhash64

from courselake.llm.pii_patterns import Span

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
WORDS_PER_CONTEXT = 200

# In a template, each of these placeholders expands to one random character, and ~ to a few lowercase letters.
PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
# Entries are (kind, prefixes, value templates). A kind of None marks hard negatives that only resemble PII.
PII_TEMPLATES = (
    (
        "email_like",
        ("", "", "mail: "),
        ("~@~.com", "~.##@~#.example.org", "~_~@~", "~[at]~.net", "~(at)~.org"),
    ),
    (
        "ip_like",
        ("", "", "from "),
        ("1##.##.#.2##", "##.1##.1##.##", "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%"),
    ),
    (
        "card_like",
        ("", "", "card "),
        ("#" * 16, "#" * 15, "####-####-####-####", "#### #### #### ####"),
    ),
    (
        "phone_like",
        ("", "", "call ", "Tel: "),
        ("(###) ###-####", "###-###-####", "+# (###) ###-####", "###.###.####"),
    ),
    (
        "phone_like",
        ("call ", "Tel: ", "phone ", "Fax: ", "mobile "),
        ("###-####", "0## #### ####", "##########"),
    ),
    ("national_id", ("", "SSN ", "ssn: "), ("###-##-####", "###.###.###-##")),
    ("bank_account", ("", "IBAN "), ("^^" + "#" * 20, "^^##^^^^" + "#" * 14)),
    (
        "secret",
        ("", "", "key "),
        ("AKIA" + "&" * 14 + "#&", "ghp_" + "*" * 35 + "#", "sk-" + "*" * 31 + "#"),
    ),
    (
        "secret",
        ('token = "', "password=", "Password: ", "secret: "),
        ("%" * 40, "%" * 18, "%" * 32, "*******#**"),
    ),
    (
        "name",
        (
            "Mr. ",
            "Mrs. ",
            "Ms ",
            "Dr. ",
            "Prof. ",
            "Dear ",
            "my name is ",
            "Name: ",
            "signed ",
        ),
        ("^~ ^~", "^~"),
    ),
    (
        None,
        ("", "in ", "Version ", "page "),
        ("#", "##", "###", "19##", "20##", "#.#", "#.##.#", "##.##", "#####"),
    ),
    (
        None,
        ("", "on "),
        (
            "20##-0#-1#",
            "##/##/20##",
            "##:##",
            "$##.##",
            "v#.#",
            "19##-20##",
            "~#",
            "^^^-#",
            "#.#-~",
        ),
    ),
    (
        None,
        ("", "see "),
        (
            "https://www.~.com/~/####",
            "http://~.org/~/^^^-#.#",
            "~.~",
            "~_~",
            "~-~",
            "(c)",
            "{~}",
        ),
    ),
    (
        None,
        ("", "the ", "under the "),
        ("^~ ^~", "^^^ ^~ ^~ ^~", "^~ ^~ ^~ ^~ ^~", "^" * 6 + " ^^^^", "^" * 20),
    ),
    (None, ("", "| "), ("^~. ^~ ^~", "^~: ^~ ^~", "^~. ^~", "^~ | ^~ | ^~")),
    (
        None,
        (
            "the name of ",
            "a key ",
            "the secret ",
            "call ",
            "card ",
            "token ",
            "dear ",
            "phone ",
        ),
        ("~", "~ ~"),
    ),
)


def build_training_examples(
    docs: DataFrame, n_examples: int = 3_000, n_documents: int = 200, seed: int = 0
) -> DataFrame:
    """Return ``text, spans`` rows that embed synthetic values in corpus text, so the tagger learns realistic context.

    Context words are sampled from at most ``n_documents`` documents and contain no digits, ``@`` or ``=``.
    """
    words = F.filter(
        split(col("text").cast("string"), r"\s+"),
        lambda word: word.rlike(r"^[^0-9@=]{1,40}$"),
    )
    sampled_docs = docs.where(
        xxhash64(lit(seed), "doc_id") % (docs.count() // n_documents + 1) == 0
    )
    excerpts = sampled_docs.select(
        F.slice(words, 1, WORDS_PER_CONTEXT).alias("words")
    ).distinct()
    contexts = [
        row.words
        for row in excerpts.orderBy(xxhash64("words")).take(n_documents)
        if row.words
    ]
    return docs.sparkSession.createDataFrame(
        list(generate_synthetic_examples(contexts, n_examples, seed)), LABELLED_SCHEMA
    )


def generate_synthetic_examples(
    contexts: Sequence[Sequence[str]], n_examples: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    rng = Random(seed)
    for _ in range(n_examples):
        kind, prefixes, templates = rng.choice(PII_TEMPLATES)
        words = (
            rng.choice(contexts)
            if contexts
            else _fill_template("~ ~ ~. ^~ ~ ~, ~ ~ ~ ~", rng).split()
        )
        insert_at = rng.randrange(len(words) + 1)
        before = " ".join(
            [
                *words[max(0, insert_at - rng.randrange(5)) : insert_at],
                rng.choice(prefixes),
            ]
        )
        value = _fill_template(rng.choice(templates), rng)
        after = " ".join(
            [
                rng.choice(("", "", "", "", ".", ",", "!!")),
                *words[insert_at : insert_at + rng.randrange(5)],
            ]
        )
        yield before + value + after, (
            [Span(kind, len(before), len(before + value))] if kind else []
        )


def _fill_template(template: str, rng: Random) -> str:
    expanded = re.sub(
        "~",
        lambda _: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        template,
    )
    return "".join(rng.choice(PLACEHOLDER_CHARS.get(char, char)) for char in expanded)
