"""Secret scans over a trigram index.

From each rule's regular expression follows a Boolean query over trigrams that any match must
contain. An inverted index of those trigrams is intersected per document, and only documents
that satisfy a rule's query are searched with its expression. A rule that allows no such query,
like a bare run of hexadecimal digits, searches every text.
"""

from __future__ import annotations

import itertools
import re._constants as rx
import re._parser as regex_parser
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. If ``group`` is given, it must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]

#: Most strings a run of literals and choices is spelled out to.
_SPELLED = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams, in lower case, that any text with a match contains: of each list at least
    one set in full. No lists: the pattern requires none."""
    query: list[list[frozenset[str]]] = []

    def close(run: set[str]) -> set[str]:
        if min(map(len, run)) >= 3:
            query.append([frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(run)])
        return {""}

    def spell(node) -> set[str] | None:
        """All strings that an expression matches, if they are few."""
        kind, value = node
        if kind is rx.LITERAL:
            return {chr(value).lower()}
        if kind is rx.IN and all(k is rx.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is rx.SUBPATTERN:
            return spell_all(value[3])
        if kind is rx.BRANCH:
            parts = [spell_all(p) for p in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is rx.MAX_REPEAT and value[1] is not rx.MAXREPEAT and value[1] <= 8:
            one = spell_all(value[2])
            many = [{"".join(p) for p in itertools.product(one or {""}, repeat=n)} for n in range(value[0], value[1] + 1)]
            return None if one is None else set().union(*many)
        return None

    def spell_all(nodes) -> set[str] | None:
        run = {""}
        for node in nodes:
            part = spell(node)
            if part is None or len(run) * len(part) > _SPELLED:
                return None
            run = {a + b for a in run for b in part}
        return run

    run = {""}
    for node in regex_parser.parse(pattern):
        part = spell(node)
        if part is None or len(run) * len(part) > _SPELLED:
            run = close(run)
        run = {a + b for a in run for b in part} if part and len(part) <= _SPELLED else {""}
    close(run)
    return query


def _candidates(docs: DataFrame, text: Column, keys: list[str], rules: list[Rule]) -> DataFrame:
    """(keys, kinds): the rules whose trigram query a document satisfies."""
    wanted = [
        (rule.kind, clause, choice, len(grams), gram)
        for rule in rules
        for clause, choices in enumerate(trigram_query(rule.pattern))
        for choice, grams in enumerate(choices)
        for gram in sorted(grams)
    ]
    clauses = {rule.kind: len(trigram_query(rule.pattern)) for rule in rules}
    grams = F.array(*[F.lit(g) for g in sorted({w[4] for w in wanted})])
    held = _with(F.lower(text), lambda lower: F.filter(grams, lambda g: F.contains(lower, g)))
    postings = docs.select(*keys, F.explode(held).alias("gram"))
    # The rules' own trigrams: as many as the patterns above spell out.
    queries = docs.sparkSession.createDataFrame(wanted, "kind string, clause int, choice int, need int, gram string")
    full = (
        postings.join(F.broadcast(queries), "gram").groupBy(*keys, "kind", "clause", "choice", "need")
        .agg(F.count_distinct("gram").alias("n")).where("n = need")
    )
    met = full.groupBy(*keys, "kind").agg(F.count_distinct("clause").alias("n"))
    enough = F.create_map(*[F.lit(x) for pair in clauses.items() for x in pair])[F.col("kind")]
    return met.where(F.col("n") == enough).groupBy(*keys).agg(F.collect_set("kind").alias("kinds"))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running total, or maximum, of an array of long numbers from 0 up.

    Each pass combines every number with the one 1, 2, 4, ... places before it, so a text with
    many secrets costs a few passes, not a growing copy per secret.
    """
    steps = F.array(*[F.lit(1 << i) for i in range(31)])

    def widen(so_far: Column, step: Column) -> Column:
        before = F.concat(F.array_repeat(F.lit(0).cast("long"), step), F.slice(so_far, 1, F.size(so_far) - step))
        return F.zip_with(so_far, before, combine)

    return _with(values, lambda once: F.aggregate(F.filter(steps, lambda step: step < F.size(once)), once, widen))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """(start, rank, end, kind) of a rule's matches. What lies between matches gives their places."""
    between = F.split(text, rule.pattern, -1)

    def place(hits: Column) -> Column:
        lengths = F.zip_with(F.slice(between, 1, F.size(hits)), hits, lambda b, h: (F.length(b) + F.length(h)).cast("long"))
        return F.zip_with(hits, _running(lengths, lambda a, b: a + b), span)

    def span(hit: Column, end: Column) -> Column:
        start = end - F.length(hit)
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"), hit.alias("hit"))

    found = _with(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), place)
    if rule.least:
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s["hit"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(found, lambda s: s.dropFields("hit"))


def with_secret_spans(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", name: str = "spans", rules: list[Rule] = RULES
) -> DataFrame:
    """``docs`` with a column ``name``: the secrets in each text, as (start, rank, end, kind).

    Places are in characters from 0, end exclusive, sorted by start, then by the rules' order
    (``rank``). Matches of one rule don't overlap, those of different rules may.

    NULL and empty texts have no secrets. Repeated rows repeat their result. ``name`` and
    names that begin with it and an underscore must not be among the columns.
    """
    ka, kb, kinds = f"{name}_ka", f"{name}_kb", f"{name}_kinds"
    keyed = docs.withColumns({ka: F.xxhash64(id_column), kb: F.xxhash64(text_column)})
    indexed = [r for r in rules if trigram_query(r.pattern)]
    found = _candidates(keyed, F.col(text_column), [ka, kb], indexed).withColumnRenamed("kinds", kinds)
    none = F.array().cast("array<struct<start: bigint, rank: int, end: bigint, kind: string>>")
    spans = []
    for rank, rule in enumerate(rules):
        must = F.array_contains(kinds, rule.kind) if rule in indexed else F.col(text_column).isNotNull()
        spans.append(F.when(must, _spans(F.col(text_column), rule, rank)).otherwise(none))
    return keyed.join(found, [ka, kb], "left").select(*docs.columns, F.array_sort(F.concat(*spans)).alias(name))


#: Pieces of text that are cut out together before each is cut out alone.
_BLOCK = 256


def masked(text: Column, spans: Column, mask: str = "[masked]") -> Column:
    """The text with every span replaced; overlapping spans are replaced as one."""

    def cut(source: Column, start: Column, end: Column) -> Column:
        return F.substr(source, (start + 1).cast("int"), (end - start).cast("int"))

    def keep(sorted_spans: Column) -> Column:
        reached = _running(F.transform(sorted_spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return _with(reached, lambda ends: join(sorted_spans, ends))

    def join(sorted_spans: Column, ends: Column) -> Column:
        # The text before a span begins where all earlier spans have ended.
        earlier = F.concat(F.array(F.lit(0).cast("long")), F.slice(ends, 1, F.size(ends) - 1))
        gaps = F.zip_with(earlier, sorted_spans, lambda e, s: F.struct(e.alias("start"), s["start"].alias("end")))
        kept = _with(F.filter(gaps, lambda g: g["start"] <= g["end"]), pieces)
        return F.concat(kept, F.substr(text, (F.element_at(ends, -1) + 1).cast("int")))

    def pieces(gaps: Column) -> Column:
        # Finding a place takes time in proportion to the text before it, hence the blocks.
        firsts = F.sequence(F.lit(1), F.size(gaps), F.lit(_BLOCK))
        return F.array_join(F.transform(firsts, lambda first: _with(F.slice(gaps, first, _BLOCK), block)), "")

    def block(gaps: Column) -> Column:
        start = gaps[0]["start"]
        inside = _with(cut(text, start, F.element_at(gaps, -1)["end"]), lambda part: F.transform(
            gaps, lambda g: F.concat(cut(part, g["start"] - start, g["end"] - start), F.lit(mask))
        ))
        return F.array_join(inside, "")

    return F.when(F.size(spans) > 0, _with(spans, keep)).otherwise(text)
