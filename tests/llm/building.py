"""Builders for small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Edge cases for word splitting, case folding, normalization and special tokens.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "\n",
        " \t\r\n\v\f",
        "a",
        "a ",
        " a",
        "a  b   c",
        "12 345",
        "?!",
    ),
    *(
        "one\r\ntwo;\r\n\r\nthree",
        "end.\nStart",
        "tab\tbed\t\tword",
        "it's we'll 'S",
        "a\x00b",
    ),
    *(
        "no\u00a0break\u2003space\u0085here\x1cnow",
        "▁under ▁▁score▁",
        "e\u0301 \u0301x J\u030c",
    ),
    *(
        "ΟΔΥΣΣΕΥΣ İstanbul ß",
        "日本語のテキスト、句読点。",
        "🙂 👩‍👩‍👧 𝒳",
        "\ufeffmark \ufffd",
    ),
    *(
        "<s> and </s> <unk> <0x41>",
        "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
        " " * 40 + "x",
    ),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(count)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a constant string column for each name, plus one whose name requires quoting."""
    return df.selectExpr(
        "*", *(f"'foreign' AS `{name}`" for name in (*names, "odd.name"))
    )


def conflicting_columns_preserved(df: DataFrame, names: Sequence[str]) -> bool:
    table = df.toArrow().select([*names, "odd.name"])
    return all(set(column.to_pylist()) == {"foreign"} for column in table.columns)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
