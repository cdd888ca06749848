"""Synthetic test documents, including edge cases."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ke lo mi nu ra sé ti vo zü an er ing tion ch qu".split()

# Names of the intermediate and output columns used by the operators.
CONFLICTING_COLUMNS = (
    "anchor bucket class_id component count digest fingerprint host ids kept kept_text lane "
    "length n n_bytes n_links n_tokens node offset original piece rank row rule score seat "
    "sequence_id size spans start toxic turn verdict"
).split()

# Synthetic fragments covering whitespace, special tokens and characters of every UTF-8 length.
_TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ),
    *("a", "the", "ing", "'s", "'", "1", "23", ".", "<", "é", "中", "😀", "\U00031350"),
    *("<|endoftext|>", "<s>", "<0x41>", "\u2581", "\ufffd"),
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    tokens = text.split()
    for index in random.Random(seed).sample(range(len(tokens)), num_replacements):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def generate_edge_case_texts() -> dict[int, str | None]:
    """Map IDs (some negative) to null, blank, long, whitespace-free, duplicate and random texts."""
    rng = random.Random(7)
    texts = [None, "", " ", "a" * 20_000, " " * 3_000, prose(1, 30_000), "中文" * 900]
    texts += [prose(2, 40)] * 3 + [prose(seed, 13 * seed) for seed in range(60)]
    texts += [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(1500)
    ]
    return {3 * index - 20: text for index, text in enumerate(texts)} | {2**62: "last"}


def documents(
    spark: SparkSession,
    rows: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
) -> DataFrame:
    """Create a shuffled, multi-partition documents DataFrame with conflicting column names."""
    rows = list(rows.items() if isinstance(rows, Mapping) else rows)
    random.Random(0).shuffle(rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
