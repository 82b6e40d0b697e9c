"""Quality rules: text statistics and a learned decision list over them.

The list is learned by sequential covering from labelled documents. Each rule is a
conjunction of thresholds that describes poor texts: it grows on two thirds of the
labelled rows by the condition that gains most, is pruned on the last third, and the
rows it covers are set aside before the next rule. The rules become one ordered
Spark CASE expression, readable as it stands.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridwind.functions.joins import bounded_broadcast
from gridwind.llm.storage import landed

BLANKS = "[ \\t-\\r]"
WINDOW = 5
# What rules may ask about; all are shares or means, so they do not depend on length.
FEATURES = ("symbol_share", "capital_share", "repeat_share", "distinct_share", "word_length",
            "stop_share", "duplicate_line_share")

Rule = list[tuple[str, str, float]]


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once, though lambdas inside use it often."""
    return F.transform(F.array(value), body)[0]


def _covered(hashes: Column) -> Column:
    """Words inside windows that occur at least twice, from the windows' hashes in order."""
    def repeated(ordered: Column) -> Column:
        return F.sort_array(F.array_compact(F.transform(ordered, lambda x, k: F.when(
            (x["h"] == F.get(ordered, k - 1)["h"]) | (x["h"] == F.get(ordered, k + 1)["h"]), x["i"]))))

    def words(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - x, F.lit(WINDOW))).cast("long"))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    places = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return _bind(F.sort_array(places), lambda ordered: _bind(repeated(ordered), words))


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with counts and shares of each whole text; a null text has no words.

    Words end at ASCII white space. ``n_repeat_words`` counts the words inside
    five-word windows that occur twice or more in the text, the first included.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(*keep, text.alias("_text"), F.array_remove(
        F.split(text, BLANKS + "+"), "").alias("_words"), F.filter(
        F.split(text, "\n"), lambda x: F.length(F.trim(F.translate(x, "\t\x0b\x0c\r", ""))) > 0
    ).alias("_lines"))

    def repeats(words: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(
            *(F.get(words, i + k) for k in range(WINDOW))))
        return _bind(windows, lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), _covered(hashes)).otherwise(0))

    counted = split.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", ""))).cast("long").alias(
            "n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > WINDOW, _bind(F.col("_words"), repeats)).otherwise(0).cast(
            "long").alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"), F.size(F.array_distinct("_words")).alias("_n_distinct"),
        F.regexp_count("_text", F.lit("\\p{Lu}")).alias("_n_capitals"),
        F.regexp_count("_text", F.lit("[.,;:]" + BLANKS)).alias("_n_stops"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return counted.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("_n_capitals", "word_chars").alias("capital_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("_n_distinct", "n_words").alias("distinct_share"),
        share("word_chars", "n_words").alias("word_length"),
        share("_n_stops", "n_words").alias("stop_share"),
        share("n_dup_lines", "_n_lines").alias("duplicate_line_share"))


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (
        F.col(f) > x if side == ">" else F.col(f) <= x for f, side, x in rule), F.lit(True))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple | None:
    """The threshold that raises the share of poor rows most, weighted by how many it keeps."""
    bins = F.explode(F.array(*(F.struct(F.lit(f).alias("f"), sum(
        ((F.col(f) > x).cast("int") for x in xs), F.lit(0)).alias("bin")) for f, xs in cuts.items())))
    counts: dict[str, dict[int, tuple[int, int]]] = {f: {} for f in cuts}
    for r in rows.select("poor", bins.alias("b")).groupBy("b.f", "b.bin").agg(
            F.count_if("poor").alias("p"), F.count_if(~F.col("poor")).alias("n")).collect():
        counts[r["f"]][r["bin"]] = (r["p"], r["n"])
    best, gain = None, 1e-9
    for f, by_bin in counts.items():
        p_all, n_all = (sum(x[i] for x in by_bin.values()) for i in (0, 1))
        if not p_all:
            return None
        for k, x in enumerate(cuts[f]):
            low = [sum(v[i] for b, v in by_bin.items() if b <= k) for i in (0, 1)]
            for side, (p, n) in (("<=", low), (">", (p_all - low[0], n_all - low[1]))):
                if p and (g := p * (math.log2(p / (p + n)) - math.log2(p_all / (p_all + n_all)))) > gain:
                    best, gain = (f, side, x), g
    return best


def learn_rules(rows: DataFrame, max_rules: int = 8, max_conditions: int = 4,
                precision: float = 0.95) -> list[Rule]:
    """Rules for poor texts from a stored table with doc_id, the features and ``poor``.

    A rule counts only if at least ``precision`` of the pruning rows it covers are
    poor. Without rows of both kinds there are no rules.
    """
    steps = [i / 32 for i in range(1, 32)]
    found = rows.agg(*(F.percentile(f, F.array(*map(F.lit, steps))).alias(f) for f in FEATURES)).first()
    cuts = {f: sorted(set(found[f])) for f in FEATURES if found[f]}
    growing = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0
    rules: list[Rule] = []
    while cuts and len(rules) < max_rules:
        left = rows.where(~reduce(lambda a, b: a | b, map(_holds, rules), F.lit(False)))
        rule: Rule = []
        while len(rule) < max_conditions:
            condition = _best_condition(left.where(growing & _holds(rule)), cuts)
            if not condition or condition in rule:
                break
            rule.append(condition)
        if not rule:
            break
        # Keep the shortest beginning of the rule that does best on the pruning rows.
        heads = [rule[:k] for k in range(1, len(rule) + 1)]
        counts = left.where(~growing).agg(*(
            F.struct(F.count_if(_holds(h) & F.col("poor")), F.count_if(_holds(h))).alias(f"h{k}")
            for k, h in enumerate(heads))).first()
        worth = [(2 * p - n) / n if n else -1.0 for p, n in counts]
        k = worth.index(max(worth))
        if worth[k] < 2 * precision - 1:
            break
        rules.append(heads[k])
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one expression: false at the first rule that holds, else true."""
    cases = F
    for rule in rules:
        cases = cases.when(_holds(rule), F.lit(False))
    return cases.otherwise(F.lit(True)) if rules else F.lit(True)


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Statistics of about ``max_rows`` labelled documents, chosen by a hash of their ids."""
    usable = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("poor"))
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    picked = docs.select("doc_id", "text").join(bounded_broadcast(chosen, 2 * max_rows), "doc_id")
    return landed(text_statistics(picked, ("doc_id", "poor")), "labelled")


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Statistics, ``base_failed`` (too short or too repetitive) and ``kept`` of every document."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_statistics(docs).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules))


def document_quality(spark: SparkSession, data_dir: str, max_labelled: int = 6000) -> DataFrame:
    """Quality verdict of every document, with rules learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rules = learn_rules(labelled_statistics(docs, labels, max_labelled))
    return judge_documents(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
