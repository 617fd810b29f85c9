"""Column expressions for names, prices, sizes, packs and URLs.

All of them are built from native Spark functions, so they run inside
whole-stage codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII word boundaries. Java's \b counts accented letters as word characters,
# while the patterns below must treat only [A-Za-z0-9_] as word characters.
_WB_BEFORE = "(?<![0-9A-Za-z_])"
_WB_AFTER = "(?![0-9A-Za-z_])"

# Unit words that may follow a size number, in the order they are tried.
UNIT_WORDS = ("gram", "g", "ml", "litre", "liter", "l", "kilogram", "kg", "gr", "mg", "lembar")

UNIT_SIZE_PATTERN = (
    _WB_BEFORE + r"([0-9]+(?:[.,][0-9]+)?)\s?(?:" + "|".join(UNIT_WORDS) + ")" + _WB_AFTER
)

# Token after the whole word "isi" (Indonesian for "contents").
PACK_TOKEN_PATTERN = _WB_BEFORE + r"isi" + _WB_AFTER + r"\s*(\S+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space (spaces, tabs, new lines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def search_keyword(name: Column | str) -> Column:
    """Search text of an own product: lowercase, keep a-z, 0-9 and space, trim.

    Punctuation vanishes rather than becoming a space, so ``1.5 L`` turns into
    ``15 l``; runs of inner spaces stay.
    """
    return F.trim(F.regexp_replace(F.lower(_col(name)), "[^a-z0-9 ]", ""))


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, exact to the microsecond and with nulls told apart from text."""
    texts = [_col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def clean_name(name: Column | str) -> Column:
    """Lowercase, keep only a-z and spaces, and collapse runs of spaces."""
    kept = F.regexp_replace(F.lower(_col(name)), "[^a-z ]", "")
    return F.regexp_replace(kept, " {2,}", " ")


def whole_number(text: Column | str, kind: str = "bigint") -> Column:
    """Text that is an optionally signed run of digits, cast; anything else null."""
    t = _col(text)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast(kind))


def normalize_price(text: Column | str) -> Column:
    """Rupiah text such as ``Rp1.250.000`` or ``Rp 12.500`` to whole rupiah.

    ``Rp`` and every dot go, then outer white space; the rest must be digits.
    Ranges, words and empty text give null.
    """
    stripped = strip_ws(F.replace(F.replace(_col(text), F.lit("Rp"), F.lit("")), F.lit("."), F.lit("")))
    return F.when(stripped.rlike(r"^[0-9]+\z"), stripped.try_cast("bigint"))


def unit_size(name: Column | str) -> Column:
    """The first size number followed by a unit word, as written; null if none."""
    return F.nullif(F.regexp_extract(F.lower(_col(name)), UNIT_SIZE_PATTERN, 1), F.lit(""))


def pack_count(name: Column | str) -> Column:
    """Items per pack read from the token after the word ``isi``.

    A number counts the items if it is followed by ``x`` and a number, by
    ``pc``, or by nothing at all. Sizes, other units and missing tokens mean
    one item.
    """
    token = F.regexp_replace(F.regexp_extract(F.lower(_col(name)), PACK_TOKEN_PATTERN, 1), "[^a-zA-Z0-9]", " ")

    def number_before(what: str) -> Column:
        return F.nullif(F.regexp_extract(token, f"([0-9]+){what}", 1), F.lit(""))

    alone = F.when(token.rlike(r"^[0-9]+\z"), token)
    return F.coalesce(number_before(r"x\s*[0-9]"), number_before("pc"), alone, F.lit("1")).try_cast("int")


def url_parts(url: Column | str) -> tuple[Column, Column, Column, Column]:
    """Shop domain, product key, query string of a listing URL, and a has-query flag.

    The URL is split on ``/``; the second last segment is the shop domain and
    the last one splits at its first ``?`` into product key and query string.
    """
    parts = F.split(_col(url), "/")
    last = F.try_element_at(parts, F.lit(-1))
    domain = F.try_element_at(parts, F.lit(-2))
    qpos = F.instr(last, "?")
    key = F.substring_index(last, "?", 1)
    ext = F.substring(last, qpos + 1, 1 << 30)
    return domain, key, ext, qpos > 0


def promo_period(start: Column | str, end: Column | str) -> Column:
    """``start _ end`` of a campaign, a null date counting as empty text."""
    return F.concat(F.coalesce(_col(start), F.lit("")), F.lit(" _ "), F.coalesce(_col(end), F.lit("")))


def sold_from_labels(labels: Column | str, expand_thousands: bool = False) -> Column:
    """Units sold from the first label title like ``100+ terjual`` ("sold").

    Thousands written ``1rb+ terjual`` do not match and give null, unless
    ``expand_thousands`` is set, which reads ``rb`` as thousands.
    """
    pattern = r"([0-9]+)(rb)?\+? terjual" if expand_thousands else r"([0-9]+)\+? terjual"
    hits = F.filter(_col(labels), lambda t: t.rlike(pattern))
    first = F.get(hits, 0)
    number = F.regexp_extract(first, pattern, 1).try_cast("bigint")
    if expand_thousands:
        number = F.when(F.regexp_extract(first, pattern, 2) == "rb", number * 1000).otherwise(number)
    return number
