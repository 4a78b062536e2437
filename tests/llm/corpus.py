"""Small test corpora and reference implementations to compare the operators against. All text is synthetic."""

import os
import random
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import make_df, read_sample_table

SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "12 345 -- !!",
    "́́",
    "nul\x00inside and \x1c separator, next\x85line",
    "no break  and  wide　\n spaces  doubled   \n\n trailing  ",
    "İstanbul ẞ ÉCOLE café voilà déjà 日本語のテキスト 🙂🙂 𝔸",
    "it's <|endoftext|> they'll  <|endoftext|>\n<s> </s> <|endoftext",
    "x" * 3000,
]


def random_text(
    n_words: int, seed: int, syllables: str = "ta ne ri mo su ke la di po ve"
) -> str:
    """Generate random words from the given syllables, with occasional line breaks."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + rng.choice(" " * 19 + "\n")
        for _ in range(n_words)
    )
    return "".join(words).strip()


def edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, nulls in every column, a duplicate row and a duplicate id."""
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, random_text(60_000, 1)])
    ]
    duplicate_row = (50, random_text(80, 2), "en", "books")
    null_id_rows = [(None, random_text(80, 3), None, None), (None, None, None, None)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (50, random_text(80, 4), "en", "books"),
        *null_id_rows,
        (-7, random_text(80, 2), None, None),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from texts (ids start at 0) or from tuples of the leading ``SCHEMA`` fields."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, SCHEMA, [row + ("en", "web")[len(row) - 2 :] for row in rows])


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns set to 'mine' whose names collide with the operators' own, plus one whose name needs quoting."""
    names = (*names, "_work_", "_work_key", "_left_0", "text_hash", "count", "odd.name")
    return docs.withColumns({name: lit("mine") for name in names})


def untouched(row, *names: str) -> bool:
    """Return whether the columns added by ``with_conflicting_columns`` were preserved."""
    return all(
        row[name] == "mine"
        for name in (*names, "_work_", "_work_key", "_left_0", "text_hash", "odd.name")
    )


def load_sample_texts(scale: str = "sf0.001") -> dict[int, str]:
    table = read_sample_table("documents", scale)
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@lru_cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def library_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return reference token ids by encoding the whole text directly with the ``tokenizers`` library."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids
