"""Small test corpora. All text is synthetic, generated from random syllables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi tre sun vé çor ña pil dru an es".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key size digest kept spans bucket start length copies word bits count weight score root".split()


def words(rng: Random, n: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def random_text(rng: Random, n: int, syllables: Sequence[str] = SYLLABLES) -> str:
    return " ".join(words(rng, n, syllables))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with any ``extra_schema`` columns, plus columns that test name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), f"doc_id long, text string{extra_schema}"
        ).coalesce(3)
    )


def generate_repetitive_rows(seed: int) -> list[tuple]:
    """Generate shuffled rows with duplicates, shared passages, periodic and very long texts, and other edge cases."""
    rng = Random(seed)
    passages = [random_text(rng, n) for n in (4, 9, 19, 20, 21, 35, 80)]
    texts = [
        " ".join(rng.choice([*passages, random_text(rng, 15)]) for _ in range(4))
        for _ in range(50)
    ]
    texts += [
        f"{random_text(rng, 12)} {passages[5]}\n{random_text(rng, 12)}"
        for _ in range(40)
    ]
    texts += [passages[6]] * 30 + [random_text(rng, 60) for _ in range(20)]
    texts += [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "a" * 900,
        "ab " * 300,
        "ab " * 21,
        "\0" * 250,
        "\u00a0".join("xy" * 30),
    ]
    texts += [
        "日本語のテキスト🙂" * 20,
        passages[5].replace(" ", "\t \n"),
        f"{random_text(rng, 30_000)} {passages[6]}",
    ]
    rows = list(zip(rng.sample(range(-50, 10**12, 10**9), len(texts)), texts))
    rows += [(7, random_text(rng, 70))] * 2 + [(None, passages[6])]
    return rng.sample(rows, len(rows))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
