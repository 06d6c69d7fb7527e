"""Finding secrets with regular expressions behind a trigram index.

From each expression follows which trigrams a text must have to match at all.
The index holds, for those trigrams, the documents that have them; combining
their postings leaves few candidates, and only these meet the expression.
Expressions without a mandatory trigram are run over every text.
"""

from dataclasses import dataclass
from itertools import product
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a pattern, and how long the match (group 0) or one of its groups must be."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 16),
)
MORE_RULES = (
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]+", 40),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES

MOST_STRINGS = 64
# Matches of a text whose spans are gathered at a time, so that a text with very many takes no time squared.
_CHUNK = 1000
_COMMON_FIRST = " etaoinshrdlcumwfgypbvkjxqz"

# One clause: at least one of these sets of trigrams must occur completely.
Clause = frozenset[frozenset[str]]


def _exact(item: tuple) -> set[str] | None:
    """All strings that a part of an expression can match, in lower case, or None if they are too many."""
    kind, value = item
    if kind is kinds.LITERAL:
        return {chr(value).lower()}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value) and len(value) <= 8:
        return {chr(c).lower() for _, c in value}
    if kind is kinds.AT:
        return {""}
    if kind is kinds.SUBPATTERN:
        return _exact_all(value[3])
    if kind is kinds.BRANCH:
        options = [_exact_all(x) for x in value[1]]
        return None if None in options else set().union(*options)
    if kind is kinds.MAX_REPEAT and value[1] <= 4:
        once = _exact_all(value[2])
        return None if once is None else {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
    return None


def _exact_all(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _exact(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def _clause(strings: set[str]) -> list[Clause]:
    """The trigrams of alternative strings; no clause if one of them is too short to have any."""
    if min(map(len, strings)) < 3:
        return []
    sets = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in strings}
    return [frozenset(x for x in sets if not any(y < x for y in sets))]


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that every text with a match fulfils; none if the pattern has no mandatory trigram."""

    def walk(items) -> list[Clause]:
        clauses, run = [], {""}
        for item in items:
            more = _exact(item)
            if more is not None and len(run) * len(more) <= MOST_STRINGS:
                run = {a + b for a in run for b in more}
                continue
            clauses += _clause(run)
            run = more or {""}
            if more is None and item[0] is kinds.SUBPATTERN:
                clauses += walk(item[1][3])
            elif more is None and item[0] is kinds.MAX_REPEAT and item[1][0]:
                clauses += walk(item[1][2])
        return clauses + _clause(run)

    return sorted(set(walk(parser.parse(pattern))), key=lambda c: sorted(map(sorted, c)))


def _row_keys(docs: DataFrame) -> dict[str, Column]:
    """Names of a row for the index: its id, and a hash of its text should ids repeat or be missing."""
    return {"_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)), "_version": F.xxhash64(docs["text"].cast("string"))}


def rarest(trigrams: frozenset[str]) -> str:
    """The trigram with the least common letters."""
    return max(sorted(trigrams), key=lambda t: sum(_COMMON_FIRST.find(c) % len(_COMMON_FIRST) for c in t))


def trigram_index(docs: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """Postings (trigram, _id, _version) of the lower-case trigrams that the queries ask for; case is ignored.

    Of trigrams that only count together, the rarest is looked for first, and
    the others only where it is found.
    """
    # Exploding an array of one keeps the text from being lower-cased anew for every trigram.
    lower = F.explode(F.array(F.lower(F.col("text").cast("string")))).alias("lower")
    texts = docs.select(*(c.alias(n) for n, c in _row_keys(docs).items()), lower)

    def found(trigram: str) -> Column:
        return F.when(F.contains("lower", F.lit(trigram)), F.lit(trigram))

    together: dict[str, set[str]] = {}
    for some in {some for query in queries.values() for clause in query for some in clause}:
        together.setdefault(rarest(some), set()).update(some)
    none = F.array().cast("array<string>")
    had = [F.when(F.contains("lower", F.lit(first)), F.array(*map(found, sorted(some)))).otherwise(none) for first, some in sorted(together.items())]
    return texts.select("_id", "_version", F.explode(F.array_distinct(F.array_compact(F.concat(*had)))).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """Per document that may match: ``kinds``, the rules whose clauses it all fulfils."""
    needs = [(kind, c, o, t, len(some), len(query)) for kind, query in queries.items() for c, clause in enumerate(query) for o, some in enumerate(sorted(clause, key=sorted)) for t in sorted(some)]
    columns = ("kind", "clause", "choice", "trigram", "trigrams", "clauses")
    terms = F.array(*(F.struct(*(F.lit(x).alias(c) for c, x in zip(columns, row, strict=True))) for row in needs))
    terms = index.sparkSession.range(1).select(F.inline(terms))
    row = ["_id", "_version", "kind", "clauses"]
    return (
        index.dropDuplicates(["_id", "_version", "trigram"]).join(F.broadcast(terms), "trigram")
        .groupBy(*row, "clause", "choice", "trigrams").count().where("count = trigrams")
        .select(*row, "clause").distinct().groupBy(*row).count().where("count = clauses")
        .groupBy("_id", "_version").agg(F.collect_set("kind").alias("kinds"))
    )


_SPANS = "array<struct<start:bigint,rule:int,kind:string,after:bigint>>"


def _spans(text: Column, number: int, rule: SecretRule) -> Column:
    """Spans of the rule's matches, leftmost first and without overlap, in code points."""
    pattern = F.lit(rule.pattern)
    # What lies between matches and the matches themselves take turns, so their lengths add up to positions.
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    none = F.array().cast(_SPANS)

    def step(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.char_length(part["gap"])
        after = begin + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), after.alias("after"))
        long_enough = F.char_length(part["value"]) >= rule.least
        return F.struct(after.alias("at"), F.when(long_enough, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    def gather(seen: Column, chunk: Column) -> Column:
        start = F.struct(seen["at"].alias("at"), none.alias("spans"))
        return F.aggregate(chunk, start, step, lambda new: F.struct(new["at"].alias("at"), F.concat(seen["spans"], F.array(new["spans"])).alias("spans")))

    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(parts) / _CHUNK).cast("int")), lambda k: F.slice(parts, k * _CHUNK + 1, F.lit(_CHUNK)))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans"))
    found = F.aggregate(chunks, start, gather, lambda seen: F.flatten(seen["spans"]))
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Per row: doc_id and ``spans`` (start, rule number, kind, after) of its secrets, by start and order of the rules.

    Null texts have none. Repeated rows are reported alike; other columns are
    ignored.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumns(_row_keys(rows))
    if queries:
        rows = rows.join(candidates(trigram_index(rows, queries), queries), ["_id", "_version"], "left")

    def searched(number: int, rule: SecretRule) -> Column:
        spans = _spans(F.col("text"), number, rule)
        if rule.kind not in queries:
            return spans
        return F.when(F.array_contains("kinds", rule.kind), spans).otherwise(F.array().cast(_SPANS))

    found = rows.select("doc_id", *(searched(n, rule).alias(f"_{n}") for n, rule in enumerate(rules)))
    return found.select("doc_id", F.sort_array(F.concat(*(F.col(f"_{n}") for n in range(len(rules))))).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["after"])), ",")
