"""Quality rules whose strictness depends on the host a document comes from.

Every document is measured. A broken hard rule rejects it anywhere. For the soft rules, two
things count together: how often the documents of its host break rules, and how far this one
does. Where failures are common a small breach is enough; on a reliable host it takes a large
one. A host with few documents says little about itself, so its failure rate is drawn towards
the rate of all hosts by a beta prior that is fitted to them.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from landfall.llm.words import blank_words, utf8, values
from landfall.session import stored

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_CONTINUATION = bytes(range(0x80, 0xC0))
#: A document that is x times over a soft limit has x ** BREACH_POWER times the odds of its host.
#: With 1, heavy breaches pass on usual hosts; more than 2 finds hardly more, but is harder on slight ones.
BREACH_POWER = 2


def measure_text(text: bytes) -> tuple[int, ...]:
    """The MEASURES of one text.

    Words are separated by ASCII white space. ``word_chars``: characters in words.
    ``n_symbols``: characters of ``#*$%&|<>``. ``n_lines``: lines with a word, of which
    ``n_dup_lines`` equal an earlier one. ``n_repeat_words``: words inside runs of three
    words that occur more than once.
    """
    words = blank_words(text)
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(first := set(runs)) < len(runs):
        again = set()
        for run in runs:
            if run in first:
                first.remove(run)
            else:
                again.add(run)
        upto = 0
        for i, run in enumerate(runs):
            if run in again:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        sum(map(len, words)) - (len(text) - len(text.translate(None, _CONTINUATION))),
        len(text) - len(text.translate(None, b"#*$%&|<>")),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
    )


def measured(docs: DataFrame, text_column: str, keep: list[str], name: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and a struct ``name`` with the MEASURES of the text."""

    def run(batches):
        for batch in batches:
            rows = [measure_text(t or b"") for t in values(batch.column(batch.num_columns - 1))]
            measures = pa.StructArray.from_arrays(
                [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(MEASURES))], MEASURES
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], measures], [*keep, name])

    schema = docs.select(*keep).schema.add(name, StructType([StructField(m, LongType()) for m in MEASURES]))
    return docs.select(*keep, utf8(text_column).alias(name)).mapInArrow(run, schema)


def breaks_hard_rule(m: str) -> Column:
    """Fewer than 50 words, or over half of them in repeated runs."""
    return (F.col(f"{m}.n_words") < 50) | (100 * F.col(f"{m}.n_repeat_words") > 50 * F.col(f"{m}.n_words"))


def breaks_soft_rule(m: str) -> Column:
    """Over 10 symbols in 100 words, over 30% repeated lines, or a mean word length outside
    3 to 12 characters."""
    n = F.col(f"{m}.n_words")
    return (
        (100 * F.col(f"{m}.n_symbols") > 10 * n)
        | (100 * F.col(f"{m}.n_dup_lines") > 30 * F.col(f"{m}.n_lines"))
        | ~F.col(f"{m}.word_chars").between(3 * n, 12 * n)
    )


def soft_breach(m: str) -> Column:
    """How many times over the limits of the soft rules a text is, 1 if over none; several
    broken rules multiply."""
    n, chars = F.greatest(f"{m}.n_words", F.lit(1)), F.greatest(f"{m}.word_chars", F.lit(1))
    over = [
        100 * F.col(f"{m}.n_symbols") / (10 * n),
        100 * F.col(f"{m}.n_dup_lines") / (30 * F.greatest(f"{m}.n_lines", F.lit(1))),
        F.greatest(3 * n / chars, chars / (12 * n)),
    ]
    return reduce(mul, (F.greatest(x, F.lit(1.0)) for x in over))


def prior_weight(hosts: DataFrame) -> tuple[float, float]:
    """(mean, weight) of the beta prior: the failure rate of all documents, and how many
    documents the prior weighs as much as.

    Rates of small hosts differ by chance alone. The part of the spread between hosts that
    the spread within them explains is taken off first (beta-binomial moments). If nothing is
    left, or every host has one document, hosts are taken to be alike.
    """
    n, failed = F.col("n"), F.col("failed")
    sums = hosts.agg(
        F.count(F.lit(1)).alias("k"), F.sum(n).alias("n"), F.sum(failed).alias("f"), F.sum(n.cast("double") * n).alias("nn"),
        F.sum(failed * (n - failed) / n).alias("within"), F.sum(failed * failed / n).alias("s"),
    ).first()
    k, total = sums["k"], sums["n"] or 1
    mean = (sums["f"] or 0) / total
    if k < 2 or total <= k:
        return mean, 1e6
    within = sums["within"] / (total - k)
    between = (sums["s"] - total * mean * mean) / (k - 1)
    size = (total - sums["nn"] / total) / (k - 1)
    alike = (between - within) / (between + (size - 1) * within) if between > within else 0.0
    return mean, min(1e6, max(1.0, (1 - alike) / alike)) if alike > 0 else 1e6


def host_rates(rows: DataFrame, host_column: str, m: str) -> DataFrame:
    """(host, n, failed, rate): documents per host that break any rule, and the posterior
    mean of the failure rate under the prior of all hosts."""
    failed = (breaks_hard_rule(m) | breaks_soft_rule(m)).cast("long")
    hosts = rows.groupBy(F.col(host_column).alias("host")).agg(F.count(F.lit(1)).alias("n"), F.sum(failed).alias("failed"))
    hosts = stored(hosts, "host-counts")  # so that texts are measured once for it
    mean, weight = prior_weight(hosts)
    return hosts.withColumn("rate", (F.col("failed") + weight * mean) / (F.col("n") + weight))


def quality_verdicts(
    docs: DataFrame, host_column: str = "source", text_column: str = "text", keep: list[str] | None = None,
    name: str = "quality", max_rate: float = 0.5,
) -> DataFrame:
    """The columns ``keep`` (default: all) of every row of ``docs`` and a struct ``name``:
    the MEASURES, ``hard`` (a hard rule is broken), ``host_rate`` and ``kept``.

    A document is kept if it breaks no hard rule and its soft breaches are small enough for
    its host. Where the host's rate is over ``max_rate``, any breach is too much; below, the
    odds of the rate times the breach (see ``soft_breach``, BREACH_POWER) must not be over the
    odds of ``max_rate``. Clean documents stay whatever their host.

    NULL and blank texts have no words and break a hard rule. Rows without a host share one
    rate. Repeated rows are counted and judged as often as they occur. ``name`` must not be
    among the kept columns.
    """
    keep = docs.columns if keep is None else keep
    rates = host_rates(measured(docs, text_column, [host_column], name), host_column, name)
    # Stored, so that Spark knows its size: it broadcasts the rates only if they are small.
    rates = stored(rates.select(F.col("host").alias(f"{name}_host"), F.col("rate").alias(f"{name}_rate")), "host-rates")
    rows = measured(docs, text_column, list(dict.fromkeys([*keep, host_column])), name)
    rows = rows.join(rates, F.col(host_column).eqNullSafe(F.col(f"{name}_host")), "left")
    hard, rate = breaks_hard_rule(name), F.col(f"{name}_rate")
    # Odds compared without a division, so that rates of 0 and 1 are fine.
    likely = rate * F.pow(soft_breach(name), F.lit(BREACH_POWER)) * (1 - max_rate) > max_rate * (1 - rate)
    verdict = F.struct(
        f"{name}.*", hard.alias("hard"), rate.alias("host_rate"),
        (~hard & ~(likely & breaks_soft_rule(name))).alias("kept"),
    )
    return rows.select(*keep, verdict.alias(name))
