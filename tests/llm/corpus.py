"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.results import frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket bundle copies count digest domain failures fold key0 label length n_tokens"
    " n_words node offset others part partition payload piece rank rate region row rows salt"
    " sample score segment shard slot start term vector version words"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    seed: int, n_words: int, vocab_size: int = 2000, stem: str = "w"
) -> str:
    """Generate random words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"{stem}{int(vocab_size ** rng.random())}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(5)}"
    return " ".join(tokens)


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def terms(text: str | None) -> list[str]:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, long and Unicode texts, a duplicate, and extreme and null IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f "),
        (903, random_text(903, 30_000)),
        (904, "y" * 100_000),
        (905, "Émile ÉMILE a b \x00 \x1c 日本語 😀 İ"),
        (906, random_text(906, 60)),
        (906, random_text(906, 60)),
        (-(2**63), random_text(907, 60)),
        (None, random_text(906, 60)),
    ]


def documents(spark, records, schema: str = "doc_id long, text string") -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = frame(spark, records, schema)
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan requires a Python worker."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
    )
