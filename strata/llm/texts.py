"""Text helpers that several operators share."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# A letter or digit before a space, a line end or a punctuation mark. No token
# pattern of the byte-level tokenizers matches across such a place, whatever
# stands before or after it. The apostrophe is left out (contractions).
_SAFE_CUT = re.compile(
    "[0-9A-Za-zÀ-ÖØ-öø-ÿА-яぁ-ゖァ-ヺ一-鿿가-힣]"
    "(?=[ \n.,;:!?、。，！？；：])"
)

# Characters from which on a text is handed to a tokenizer in pieces.
PIECE_CHARS = 1 << 16


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text into pieces that tokenize exactly as the whole does.

    Each piece is at least ``size`` characters long and ends at the next place
    where a token must end anyway; a text without such a place stays whole.
    """
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size - 1)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]
