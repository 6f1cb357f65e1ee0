"""IRI construction and encoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kgmill.functions.text import col_, let


def title_iri(prefix, title) -> Column:
    """``prefix`` plus the title with spaces as underscores."""
    return F.concat(col_(prefix), F.regexp_replace(col_(title), " ", "_"))


def iri_to_uri(c) -> Column:
    """Write every character above U+007F as upper-case ``%XX`` UTF-8 bytes."""

    def tok(t):
        encoded = F.regexp_replace(F.hex(F.encode(t, "UTF-8")), "(..)", "%$1")
        return F.when(t.rlike("^[\\x00-\\x7F]"), t).otherwise(encoded)

    def encoded_parts(s):
        return F.array_join(F.transform(F.regexp_extract_all(s, F.lit("[^\\x00-\\x7F]+|[\\x00-\\x7F]+"), 0), tok), "")

    # Text of as many bytes as characters is all ASCII.
    return let(col_(c), lambda s: F.when(F.octet_length(s) == F.char_length(s), s).otherwise(encoded_parts(s)))


def escape_non_ascii(c, above: int = 0x7E) -> Column:
    """N-Triples escapes ``\\uXXXX`` / ``\\UXXXXXXXX`` for characters above ``above``."""
    cls = f"\\x00-\\x{above:02X}"

    def tok(t):
        cp = F.hex(F.encode(t, "UTF-32"))
        return (
            F.when(t.rlike(f"^[{cls}]"), t)
            .when(F.substring(cp, 1, 4) == "0000", F.concat(F.lit("\\u"), F.substring(cp, 5, 4)))
            .otherwise(F.concat(F.lit("\\U"), cp))
        )

    def escaped_parts(s):
        return F.array_join(F.transform(F.regexp_extract_all(s, F.lit(f"[^{cls}]|[{cls}]+"), 0), tok), "")

    return let(col_(c), lambda s: F.when(s.rlike(f"[^{cls}]"), escaped_parts(s)).otherwise(s))
