"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"

SYLLABLES = {
    "north": "sk ol ve nd tr ø ka rs".split(),
    "south": "ma ri lo sa na ñe tu ia".split(),
    "east": "жи ва ро ст ка ни до ле".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  leading and trailing  \n\n",
    "it's we'll THEY'RE 12345 67.8 ...!?",
    "no\xa0break\xa0 \u2003 wide\u3000  spaces\x85 \u2028 here\u1680  too\u205f  \x1c \x1f  x",
    "nul\x00byte \x00 \ufeffmark",
    "日本語のテキスト 🙂👍🏽 e\u0301 ÀÉÎ",
    "<|endoftext|> <unk> ▁ Ġ",
    "x" * 5000,
]


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Append a literal column for each name, using the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in names))


def random_text(rng: random.Random, word_count: int, lang: str = "north") -> str:
    """Generate random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    words = text.split()
    for _ in range(edit_count):
        idx = rng.randrange(len(words))
        words[idx : idx + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1), "south"
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_connected_components(node_ids, edges) -> dict[int, tuple[int, int]]:
    """Return each node's degree and the smallest ID in its component, using breadth-first search."""
    neighbours = {node: set() for node in node_ids}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for root in sorted(node_ids):
        queue = [root]
        for node in queue:
            if node not in roots:
                roots[node] = root
                queue += neighbours[node]
    return {node: (len(neighbours[node]), roots[node]) for node in node_ids}
