"""String expressions used across the jobs (all native Column expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stable gene id: ENS, an optional species code in capitals, G, eleven digits.
GENE_ID_PATTERN = r"^ENS[A-Z]*G[0-9]{11}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized_id(c: Column | str) -> Column:
    """Requested ids compare after stripping white space and upper-casing; null stays null."""
    return F.upper(strip_space(c))


def is_gene_id(c: Column | str) -> Column:
    """True when the (normalized) id is a well-formed stable gene id; never null."""
    return F.coalesce(_col(c).rlike(GENE_ID_PATTERN), F.lit(False))


def species_name(c: Column | str) -> Column:
    """``mus_musculus`` -> ``Mus musculus``: '_' becomes a space, only the first character is capitalised."""
    spaced = F.translate(_col(c), "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substring(spaced, 2, 1 << 30))


def dataset_name(c: Column | str, all_initials: bool = True) -> Column:
    """Mart dataset of an organism: initials of all tokens but the last, the last token, ``_gene_ensembl``.

    ``canis_lupus_familiaris`` -> ``clfamiliaris_gene_ensembl``; lower-cased; null stays null.
    With ``all_initials=False`` only the first token's initial is kept
    (``cfamiliaris_gene_ensembl``), the form the cross-reference lookup uses.
    """
    tokens = F.split(F.translate(_col(c), " ", "_"), "_")
    n = F.size(tokens)
    if all_initials:
        parts = F.transform(tokens, lambda t, i: F.when(i < n - 1, F.substring(t, 1, 1)).otherwise(t))
        return F.lower(F.concat(F.array_join(parts, ""), F.lit("_gene_ensembl")))
    first = F.substring(F.get(tokens, 0), 1, 1)
    return F.lower(F.concat(first, F.get(tokens, n - 1), F.lit("_gene_ensembl")))


def feature_label(name: Column | str, kind: Column | str) -> Column:
    """``name(type)``; null when either part is null."""
    return F.concat(_col(name), F.lit("("), _col(kind), F.lit(")"))


def display_label(symbol: Column | str, ident: Column | str) -> Column:
    """``symbol / id``, or the bare id when the symbol is null."""
    return F.concat_ws(" / ", _col(symbol), _col(ident))


def file_safe_id(c: Column | str) -> Column:
    """Every ':' becomes '_' (GO:0001 -> GO_0001), so an id can name a file or key."""
    return F.translate(_col(c), ":", "_")


def decode_file_safe_id(c: Column | str) -> Column:
    """Undo :func:`file_safe_id` for ids with one colon: only the first '_' turns back into ':'."""
    return F.regexp_replace(_col(c), r"^([^_]*)_", "$1:")


def _r_number(x: Column) -> Column:
    """A double as R writes it: 15 significant digits, trailing zeros dropped, and scientific notation
    (``1e+05``) only when it is narrower than the fixed form (``123456`` stays fixed)."""
    sci15 = F.format_string("%.14e", F.abs(x))
    exponent = F.substring_index(sci15, "e", -1)
    e = exponent.try_cast("int")
    mant = F.regexp_replace(F.substring_index(sci15, "e", 1), r"\.?0+$", "")
    digits = F.regexp_replace(mant, r"\.", "")
    k = F.length(digits)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    sci = F.concat(sign, mant, F.lit("e"), exponent)
    whole = F.when(k <= e + 1, F.rpad(digits, e + 1, "0")).otherwise(F.substr(digits, F.lit(1), e + 1))
    after = F.when(k > e + 1, F.concat(F.lit("."), F.substr(digits, e + 2, k))).otherwise(F.lit(""))
    fixed = F.when(e >= 0, F.concat(sign, whole, after)).otherwise(
        F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Inf"))
        .when(x == float("-inf"), F.lit("-Inf"))
        .when(x == 0, F.lit("0"))
        .when(F.length(fixed) <= F.length(sci), fixed)
        .otherwise(sci)
    )


def r_text(c: Column | str, dtype: str | None = None) -> Column:
    """Text form of a value as R's ``paste`` writes it: ``NA`` for missing, ``TRUE``/``FALSE``,
    doubles with 15 significant digits (``32``, ``0.1``, ``1e+05``), anything else as its text.

    ``dtype`` is the column's Spark type name (``double``, ``boolean``, ...); a
    named column of a DataFrame can pass ``df.schema[name].dataType.typeName()``.
    """
    col = _col(c)
    if dtype in ("double", "float"):
        text = _r_number(col.cast("double"))
    elif dtype == "boolean":
        text = F.when(col, F.lit("TRUE")).when(~col, F.lit("FALSE"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("NA"))


def paste(*cols: Column | str, sep: str = "", types: dict[int, str] | None = None) -> Column:
    """Variadic concatenation of R text forms (missing values read ``NA``).

    ``types`` maps argument positions to Spark type names where R's form
    differs from a plain cast (doubles, booleans).
    """
    types = types or {}
    return F.concat_ws(sep, *[r_text(c, types.get(i)) for i, c in enumerate(cols)])


def capitalize_first(c: Column | str, dtype: str | None = None) -> Column:
    """Upper-case the first character of the whole value (in its R text form), not of each word."""
    col = r_text(c, dtype)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))


def paste_capitalized(*cols: Column | str, sep: str = "", types: dict[int, str] | None = None) -> Column:
    """Concatenation where each argument's first character is upper-cased; ``types`` as in ``paste``."""
    types = types or {}
    return F.concat_ws(sep, *[capitalize_first(c, types.get(i)) for i, c in enumerate(cols)])


def overwrite_at(c: Column | str, pos: int, text: str) -> Column:
    """Overwrite characters from 1-based ``pos`` with ``text``, whatever they were."""
    return F.overlay(_col(c), F.lit(text), F.lit(pos))


def floor_mod(c: Column | str, n: int) -> Column:
    """Floored modulo (R's %%): the result takes the sign of the divisor."""
    return F.pmod(_col(c), F.lit(n)) if n > 0 else _col(c) - F.lit(n) * F.floor(_col(c) / F.lit(n))


def floor_div(c: Column | str, n: int) -> Column:
    """Floored integer division (R's %/%)."""
    return F.floor(_col(c) / F.lit(n))


def log_plus(c: Column | str, base: float = 2.0, offset: float = 1.0) -> Column:
    """log_base(x + offset); null where the argument is not positive."""
    x = _col(c) + F.lit(offset)
    return F.when(x > 0, F.log(float(base), x))
