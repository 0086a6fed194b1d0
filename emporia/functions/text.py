"""Full-text tokens as built-in Column expressions.

Rule: lower-case, strip accents (what remains of a letter after canonical
decomposition without its combining marks, with đ folded to d), then take
maximal runs of letters, digits and underscore, dropping tokens shorter
than three characters and the stopwords below. Accent stripping is one
``translate`` over a character map derived from Unicode decomposition, so
tokenizing stays inside the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TOKEN_LENGTH = 3

# Words never indexed or searched.
STOPWORDS = [
    "about", "are", "com", "for", "from", "how", "that", "the", "this", "was", "what", "when", "where", "who",
    "will", "with", "und", "www",
]

# Code points after this one have no canonical decomposition.
_LAST_DECOMPOSED = 0x2FA1D


def _accent_map() -> tuple[str, str]:
    src, dst = ["đ", "Đ"], ["d", "D"]
    for ch in map(chr, range(0x80, _LAST_DECOMPOSED + 1)):
        if unicodedata.decomposition(ch):
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_map()


def fold(text: Column) -> Column:
    """Lower-cased text without accents."""
    lowered = F.lower(text)
    stripped = F.translate(lowered, ACCENTED, UNACCENTED)
    return F.regexp_replace(stripped, r"\p{M}+", "")


def tokens(text: Column) -> Column:
    """Array of index tokens of ``text`` (in order, repeats kept)."""
    words = F.regexp_extract_all(fold(text), F.lit(r"[\p{L}\p{N}_]+"), 0)
    stop = F.array(*[F.lit(w) for w in STOPWORDS])
    return F.filter(words, lambda w: (F.char_length(w) >= MIN_TOKEN_LENGTH) & ~F.array_contains(stop, w))


def python_tokens(text: str | None) -> list[str]:
    """The same rule in plain Python, for checking small inputs."""
    import re

    if text is None:
        return []
    t = unicodedata.normalize("NFC", text).lower().replace("đ", "d")
    t = "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c))
    return [w for w in re.findall(r"[^\W]+", t) if len(w) >= MIN_TOKEN_LENGTH and w not in STOPWORDS]
