"""URL filter: host and path rules first, a character language model for the rest.

URLs that a rule decides are the examples: one variable-order Markov model is counted from the
allowed ones and one from the blocked ones. Each estimates a character from the two before it,
smoothed by the estimate from one, then none. A URL is judged by the difference of its two
log-likelihoods per character against the point half-way between the examples' means.

The model reads all of a URL after ``://``, or the whole of one without it, over an alphabet of 34 signs, so a model is a table of 34^3 entries
however many URLs there are; it travels to the rows as one constant array, and the rows are
never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters, one sign for all digits, and the usual marks. Place 0 stands for anything else.
SIGNS = LOWER + "0./-_~%"
N = len(SIGNS) + 1
#: Weight of the shorter context's estimate, in observations.
WEIGHT = 4.0


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty when there is no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def _first_fit(rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host), r.name)):
        host = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
        out = F.when(host & F.startswith("path", F.lit(rule.path)), F.lit(value(rule))).otherwise(out)
    return out


def _signs(text: Column) -> Column:
    plain = F.translate(F.translate(text, UPPER, LOWER), "123456789", "000000000")
    return F.when(text == "", F.array().cast("array<int>")).otherwise(F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(SIGNS), c)))


def _places(signs: Column) -> Column:
    """One number per character: the two signs before it and its own, in base ``N``."""
    before = lambda k: F.slice(F.concat(F.array(*[F.lit(0)] * k), signs), 1, F.size(signs))
    return F.zip_with(F.zip_with(before(2), before(1), lambda a, b: a * N + b), signs, lambda context, c: context * N + c)


def _log_ratio(examples: DataFrame) -> DataFrame:
    """``at`` (context and character) and the log ratio of both models, for all N^3 places."""
    counts = examples.select(F.explode("places").alias("at"), "good").groupBy("at").agg(
        F.sum(F.col("good").cast("long")).alias("allow"), F.sum((~F.col("good")).cast("long")).alias("block"))
    every = examples.sparkSession.range(N**3).withColumnRenamed("id", "at")
    table = every.join(counts, "at", "left").na.fill(0, ["allow", "block"])
    at = F.col("at")
    context = F.floor(at / N)

    def estimate(count: str) -> Column:
        total = lambda *by: F.sum(count).over(Window.partitionBy(*by))
        none = (total(at % N) + 1.0) / (total(F.lit(0)) + N)
        one = (total(at % (N * N)) + WEIGHT * none) / (total(context % N) + WEIGHT)
        return (F.col(count) + WEIGHT * one) / (total(context) + WEIGHT)

    return table.select("at", F.log(estimate("allow") / estimate("block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    The longest fitting rule decides; ``rule`` is null where none fits, and then the model does.
    A null URL, or one without ``://``, has an empty host and path; a null or empty one scores 0. Without
    examples of both kinds every score and the threshold are 0, and such URLs are allowed.
    Input columns with the names of results are replaced.
    """
    names = ("host", "path", "rule", "score", "verdict")
    whole = F.coalesce(F.col(url), F.lit(""))
    host, path = split_url(whole)
    at = F.instr(whole, "://")
    read = F.when(at > 0, whole.substr(at + 3, F.length(whole))).otherwise(whole)
    urls = (
        pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"), read.alias("read"))
        .withColumns({"rule": _first_fit(rules, lambda r: r.name), "ruled": _first_fit(rules, lambda r: r.verdict), "signs": _signs(F.col("read"))})
        .withColumn("places", _places(F.col("signs")))
    )
    examples = urls.where("ruled is not null").select("places", (F.col("ruled") == "allow").alias("good"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "ratio"))), lambda x: x["ratio"].cast("string"))
    table = F.split(F.lit(_log_ratio(examples).agg(F.array_join(in_order, " ")).first()[0]), " ").cast("array<double>")
    total = F.aggregate("places", F.lit(0.0), lambda before, at: before + F.get(table, at))
    score = F.when(F.size("places") > 0, total / F.size("places")).otherwise(0.0)
    mean = lambda good: F.avg(F.when(F.col("good") == good, F.col("score")))
    half_way = examples.select("good", score.alias("score")).agg((mean(True) + mean(False)) / 2).first()[0]
    other = F.when(score >= F.lit(half_way or 0.0), "allow").otherwise("block")
    kept = [F.col("row").getField(c).alias(c) for c in pages.columns if c.lower() not in names]
    return urls.select(*kept, "host", "path", "rule", score.alias("score"), F.coalesce("ruled", other).alias("verdict"))
