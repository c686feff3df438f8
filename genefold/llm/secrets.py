"""Secret scans: a trigram index finds the texts in which a rule can match at all.

From each rule's regular expression the scan derives a Boolean query over
trigrams ("all of these, or all of those").  The index holds, for every trigram
that some query asks for, the texts containing it; intersecting the postings
leaves a few candidates, and only those are searched with the expression.  A
rule without mandatory trigrams, such as a bare run of hex digits, searches
every text.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as re_ops
from re import _parser as re_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.llm.common import content_key, let, read_landed, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the fewest characters that ``group`` needs for a match to count."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: The base rules, in the order in which spans with the same start are listed.
BASE_RULES = (
    Rule("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]+", 24),
)
#: Further credentials with a fixed shape.
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("map_key", "AIza[A-Za-z0-9_-]+", 39),
    Rule("payment", "[rs]k_live_[A-Za-z0-9]+", 32),
    Rule("signed_claims", "eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", 40),
)
RULES = BASE_RULES + MORE_RULES
#: Alternatives that one stretch of an expression may expand to before the stretch is cut.
MOST_STRINGS = 64


def _stretches(items) -> list[tuple[set[str], bool]]:
    """The literal stretches of a parsed expression, each with the strings it may read.

    The flag tells whether the next item follows the stretch directly.
    """
    found: list[tuple[set[str], bool]] = [({""}, True)]

    def follow(strings: set[str], closed: bool = True) -> None:
        last, joined = found[-1]
        longer = {a + b for a in last for b in strings}
        if joined and len(longer) <= MOST_STRINGS:
            found[-1] = (longer, closed)
        else:
            found.append((strings, closed))

    def cut() -> None:
        found[-1] = (found[-1][0], False)

    for op, value in items:
        if op is re_ops.LITERAL:
            follow({chr(value).lower()})
        elif op is re_ops.IN and len(value) <= 8 and all(o is re_ops.LITERAL for o, _ in value):
            follow({chr(v).lower() for _, v in value})
        elif op is re_ops.SUBPATTERN:
            inner = _stretches(value[-1])
            follow(*inner[0])
            for strings, closed in inner[1:]:
                cut()
                follow(strings, closed)
        elif op is re_ops.BRANCH:
            options = [_stretches(branch) for branch in value[1]]
            if all(len(o) == 1 and o[0][1] for o in options):
                follow(set().union(*(o[0][0] for o in options)))
            else:
                cut()
        elif op is re_ops.MAX_REPEAT:
            low, high, body = value
            inner = _stretches(body)
            exact = len(inner) == 1 and inner[0][1]
            if exact and (low, high) == (0, 1):
                follow(inner[0][0] | {""})
            elif exact and low == high:
                for _ in range(low):
                    follow(inner[0][0])
            elif exact and low >= 1:
                follow(inner[0][0], False)
            else:
                cut()
        else:
            cut()
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that must all hold for ``pattern`` to match a lower-cased text.

    A clause is a list of alternatives, each a set of trigrams that must all
    occur.  No clauses: the expression has no mandatory trigrams.
    """
    clauses = []
    for strings, _ in _stretches(re_parser.parse(pattern)):
        options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in options:
            clauses.append(sorted((o for o in options if not any(other < o for other in options)), key=sorted))
    return clauses


def _text_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def candidate_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key`` of each different text with ``rules``, the indexed kinds that may match it; other texts have no row."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    wanted = sorted({t for q in queries.values() for clause in q for option in clause for t in option})
    present = let(F.lower(F.col(text)), lambda low: F.filter(_text_array(wanted), lambda t: F.contains(low, t)))
    whole = F.struct(content_key(F.col(text)).alias("key"), present.alias("trigrams"))
    index = stored(
        docs.select(F.inline(let(whole, lambda d: F.transform(
            d["trigrams"], lambda t: F.struct(t.alias("trigram"), d["key"].alias("key")))))),
        "trigram-index",
    )
    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query: list[list[frozenset[str]]]) -> Column:
        every = F.lit(True)
        for clause in query:
            some = F.lit(False)
            for option in clause:
                some = some | (F.size(F.array_except(_text_array(sorted(option)), F.col("held"))) == 0)
            every = every & some
        return every

    kinds = [F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]
    if not kinds:
        return held.select("key", F.array().cast("array<string>").alias("rules")).limit(0)
    return held.select("key", F.array_compact(F.array(*kinds)).alias("rules")).filter(F.size("rules") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of one rule, left to right without overlap, as ``start``, ``order``, ``end``, ``kind`` in code points.

    ``split`` gives the pieces between the matches, so running sums of lengths
    give the places.
    """
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def place(found: Column) -> Column:
        parts = F.arrays_zip(
            F.transform(F.slice(F.split(text, rule.pattern), F.lit(1), F.size(found)), lambda p: F.length(p)).alias("gap"),
            F.transform(found, lambda m: F.length(m)).alias("length"),
            F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), lambda m: F.length(m)).alias("size"),
        )
        return F.aggregate(
            parts,
            F.struct(F.lit(0).alias("at"), empty.alias("spans")),
            lambda acc, p: F.struct(
                (acc["at"] + p["gap"] + p["length"]).alias("at"),
                F.when(p["size"] < rule.least, acc["spans"]).otherwise(F.concat(acc["spans"], F.array(F.struct(
                    (acc["at"] + p["gap"]).alias("start"), F.lit(order).alias("order"),
                    (acc["at"] + p["gap"] + p["length"]).alias("end"), F.lit(rule.kind).alias("kind"),
                )))).alias("spans"),
            ),
            lambda acc: acc["spans"],
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, empty).otherwise(place(found)))


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``spans`` (``start``, ``order``, ``end``, ``kind``, sorted) of every document.

    Places are code points, the end exclusive.  Null text counts as empty and
    has no spans; repeated rows each keep their row; spans of different kinds
    may overlap.
    """
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    rows = docs.select(F.struct(*docs.columns).alias("row"), content_key(F.col(text)).alias("key"))
    # From a written table, the join can deal the copies of one text out to several tasks.
    rows = rows.join(stored(candidate_rules(docs, text, rules), "secret-candidates"), "key", "left")
    body = F.coalesce(F.col("row")[text], F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    each = [
        F.when(F.array_contains("rules", r.kind), _spans(body, r, i)).otherwise(none) if r.kind in indexed
        else _spans(body, r, i)
        for i, r in enumerate(rules)
    ]
    return rows.select("row", F.sort_array(F.concat(*each)).alias("spans"))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret replaced by ``mark``; all rows and columns stay, ``n_chars`` follows the text."""
    found = find_secrets(docs, text, rules)
    body = F.col("row")[text]
    rest = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["out"]).otherwise(
                F.concat(acc["out"], F.substring(body, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(body, acc["at"] + 1, F.length(body))),
    )
    found = found.select("row", F.when(F.size("spans") == 0, body).otherwise(rest).alias("clean"))
    changed = {text: F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by base kind, a digest of the base spans and all spans of every landed document."""
    found = find_secrets(read_landed(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size("spans") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select(F.col("row.doc_id").alias("doc_id"), *count,
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
