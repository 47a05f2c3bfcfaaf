"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from fleetodds.operators.staging import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
MAX_ID = 2**63 - 1

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "a",
    " \tlead and trail\r\n ",
    "it's   they'll \n\n  3.14159, 'twas\x0b\x0cdone\x1c next \x1f",
    "café café ́x ΟΔΟΣ İstanbul",
    "no-break space   wide　   \u0085x  ",
    "中文没有空格 \U0001f69a\U0001f69a \U00011f04 nul\x00byte",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>\n\n<|startoftext|> <|ENDOFTEXT|> <|endof",
)

_SYLLABLES = "ka lo mi ne su ta ri vo den bar é ün".split()


def prose(seed, n_words: int) -> str:
    """Generate text from random pseudo-words, so different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edited(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the words at the given positions with ``<prefix>-<position>``."""
    tokens = words(text)
    for position in positions:
        tokens[position] = f"{prefix}-{position}"
    return " ".join(tokens)


def create_documents_df(spark, rows):
    """Create a DataFrame with three partitions from ``(doc_id, text)`` pairs."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def documents(spark, rows):
    """Create a DataFrame with the full document schema from ``(doc_id, text, lang, source)`` rows."""
    return create_local_dataframe(
        spark, [(*row, len(row[1] or "")) for row in rows], DOCUMENT_SCHEMA
    )


def rank(doc_id: int | None) -> int:
    return MAX_ID if doc_id is None else doc_id
